"""Session-level aggregation and lookup of the underlying actions."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    max_by,
    timestamp_seconds,
    when,
)

from footfall.functions.text import comma_list, null_if_empty
from footfall.operators.joins import is_hot_key
from footfall.sources.actions import get_timed_actions

DETAIL_COLUMNS = (
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def session_actions(actions: DataFrame, *required_columns: str) -> DataFrame:
    """Return the actions that have a session id and a valid timestamp."""
    return get_timed_actions(actions, "session_id", *required_columns)


def is_hot_session(actions: DataFrame) -> Column:
    """Flag rows whose session has too many `actions` for one Spark task, such as a bot session."""
    return is_hot_key(actions, ["session_id"])


def aggregate_session_spans(
    timed_actions: DataFrame, *aggregates: Column, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Compute each session's time span and action count, plus any additional `aggregates`.

    All are partially aggregated map-side, so a hot session shuffles one row per input partition.
    """
    spans = timed_actions.groupBy(*scope, "session_id").agg(
        F.min("action_second").alias("start_second"),
        F.max("action_second").alias("end_second"),
        count("*").alias("step_length"),
        *aggregates,
    )
    return with_span_times(spans)


def with_span_times(spans: DataFrame) -> DataFrame:
    """Derive `start_time`, `end_time` and `visit_length` from the start and end epoch seconds."""
    return spans.withColumns(
        {
            "start_time": timestamp_seconds("start_second"),
            "end_time": timestamp_seconds("end_second"),
            "visit_length": col("end_second") - col("start_second"),
        }
    )


def latest_user(time_column: str, condition: Column | bool = True) -> Column:
    """Aggregate to the latest non-null user id matching `condition`, breaking ties by highest id.

    Time and id are packed into one number, because a struct would force a sort-based aggregation.
    """
    user_id = col("user_id")
    ordering_key = (
        col(time_column).cast("decimal(12, 0)") * lit(Decimal(2**64)) + user_id
    )
    return max_by(user_id, when(user_id.isNotNull() & condition, ordering_key)).alias(
        "user_id"
    )


def summarize_sessions(timed_actions: DataFrame, *scope: str) -> DataFrame:
    """Return each session's user, times, lengths, and distinct keywords and clicked categories."""
    return aggregate_session_spans(
        timed_actions,
        latest_user("action_second"),
        comma_list(collect_set(null_if_empty(col("search_keyword")))).alias(
            "search_keywords"
        ),
        comma_list(collect_set("click_category_id")).alias("click_category_ids"),
        scope=scope,
    ).select(
        *scope,
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        "visit_length",
        "step_length",
        "search_keywords",
        "click_category_ids",
    )


def get_session_details(
    timed_actions: DataFrame, sessions: DataFrame, *scope: str
) -> DataFrame:
    """Return the raw actions of the given `sessions`, ignoring duplicate session keys.

    `sessions` is broadcast, so it must be bounded, such as a top-N list or a fixed-size sample.
    """
    join_keys = [*scope, "session_id"]
    matched_actions = timed_actions.join(
        broadcast(sessions.select(*join_keys)), join_keys, "semi"
    )
    return matched_actions.select(*scope, *DETAIL_COLUMNS)
