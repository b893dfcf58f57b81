"""Sequential pattern mining over session page views, with gaps allowed between pages."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    flatten,
    size,
    sort_array,
    struct,
)

from footfall.operators.joins import join_lookup
from footfall.operators.subsequences import count_extensions
from footfall.pages.steps import VIEW_ORDER, page_steps, explode_steps
from footfall.runtime import create_literal_table, materialize

MAX_FLOW_LENGTH = 4
SHORT_SESSION_THRESHOLD = 1000

_SCHEMA = "page_flow string, flow_length int, session_count bigint"


def mine_frequent_flows(
    views: DataFrame,
    min_support: Fraction = Fraction(1, 10),
    short_session: int = SHORT_SESSION_THRESHOLD,
) -> DataFrame:
    """Return all sequences of two to four pages that occur in at least `min_support` of sessions.

    Each pass over the sessions extends the frequent flows by one page, since every prefix of a
    frequent flow must also be frequent. Sessions with more than `short_session` views are
    compressed first, which does not change the counts.
    """
    session_pages = materialize(views.groupBy("session_id", "page_id").count())
    session_sizes = materialize(
        session_pages.groupBy("session_id").agg(F.sum("count").alias("views"))
    )
    min_count = math.ceil(min_support * session_sizes.count())
    frequent_pages = materialize(
        session_pages.groupBy("page_id").count().filter(col("count") >= min_count)
    )
    long_sessions = materialize(session_sizes.filter(col("views") > short_session))

    frequent_page_views = join_lookup(views, frequent_pages, "page_id", "semi")
    sorted_views = sort_array(collect_list(struct("action_second", "page_id")))
    # Repartition first to avoid sorting an entire input split when grouping by session.
    short_sequences = (
        join_lookup(frequent_page_views, long_sessions, "session_id", "anti")
        .repartition("session_id")
        .groupBy("session_id")
        .agg(sorted_views["page_id"].alias("pages"))
    )
    compressed_sequences = compress_session_sequences(
        join_lookup(frequent_page_views, long_sessions, "session_id", "semi")
    )
    sequences = materialize(
        short_sequences.unionByName(compressed_sequences).select("pages")
    )

    flows, levels = frequent_pages.select(array("page_id").alias("pattern")), []
    while len(levels) < MAX_FLOW_LENGTH - 1 and (
        prefixes := [row.pattern for row in flows.collect()]
    ):
        flows = materialize(
            count_extensions(sequences, prefixes).filter(col("count") >= min_count)
        )
        levels.append(flows)
    if not levels:
        return create_literal_table(views.sparkSession, [], _SCHEMA)
    return reduce(DataFrame.union, levels).select(
        array_join(col("pattern").cast("array<string>"), ",").alias("page_flow"),
        size("pattern").alias("flow_length"),
        col("count").alias("session_count"),
    )


def compress_session_sequences(views: DataFrame) -> DataFrame:
    """Compress each session to `pages` with exactly the same subsequences of up to four pages.

    If a session contains a, b, c, d, it also matches using its first a, the first b after that,
    its last d and the last c before that. The session can therefore be split into segments at the
    first and last view of every page, keeping only each page's first and last view per segment.
    The compressed length depends on the number of distinct pages, not on the session length.
    """
    position = col("position")
    steps = materialize(
        explode_steps(page_steps(views), MAX_FLOW_LENGTH).select(
            "session_id", "page_id", struct(*VIEW_ORDER).alias("position")
        )
    )
    endpoints = array(F.min(position), F.max(position)).alias("ends")

    def collect_positions(page_endpoints: DataFrame) -> DataFrame:
        positions = sort_array(array_distinct(flatten(collect_list("ends"))))
        return page_endpoints.groupBy("session_id").agg(positions.alias("positions"))

    boundaries = materialize(
        collect_positions(steps.groupBy("session_id", "page_id").agg(endpoints))
    )
    segment_idx = size(F.filter("positions", lambda boundary: boundary < position))
    is_boundary = array_contains("positions", position)
    segment_endpoints = (
        join_lookup(steps, boundaries, "session_id")
        .groupBy(
            "session_id",
            "page_id",
            segment_idx.alias("passed"),
            is_boundary.alias("is_landmark"),
        )
        .agg(endpoints)
    )
    return collect_positions(segment_endpoints).select(
        "session_id", col("positions.page_id").alias("pages")
    )
