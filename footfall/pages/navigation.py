"""Page transitions, dwell time and the most frequent navigation paths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    lit,
    posexplode,
    try_divide,
)

from footfall.functions.numbers import sum_if
from footfall.functions.times import MINUTE
from footfall.operators.ranking import get_top_n_per_group
from footfall.operators.timeline import with_lagged_values
from footfall.pages.steps import page_steps, with_previous_pages
from footfall.sessions.summary import is_hot_session
from footfall.sources.actions import filter_not_null

MAX_DWELL_SECONDS = 30 * MINUTE


def count_page_transitions(views: DataFrame) -> DataFrame:
    """Return each direct page transition's count, session count and share of outgoing transitions."""
    transitions = (
        filter_not_null(
            with_previous_pages(page_steps(views), keep=["session_id"]), "previous_1"
        )
        .groupBy(col("previous_1").alias("from_page"), col("page_id").alias("to_page"))
        .agg(
            F.sum("views").alias("move_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_page"))
    return transitions.select(
        "from_page",
        "to_page",
        concat_ws("_", "from_page", "to_page").alias("page_slice"),
        "move_count",
        "session_count",
        (col("move_count") / outgoing_total).alias("move_share"),
    )


def compute_page_traffic(
    views: DataFrame, max_dwell_seconds: int = MAX_DWELL_SECONDS
) -> DataFrame:
    """Compute each page's views, entries, exits, bounces and mean dwell time.

    Dwell time is the seconds until the next view. Gaps over `max_dwell_seconds` are excluded.
    """
    history = with_previous_pages(page_steps(views), keep=["gap"])
    dwell_seconds = col("gap")
    is_valid_dwell = dwell_seconds <= max_dwell_seconds
    transitions = history.groupBy("page_id", col("previous_1").alias("from_page")).agg(
        F.sum("views").alias("views"),
        sum_if(is_valid_dwell, "views").alias("dwells"),
        sum_if(is_valid_dwell, dwell_seconds * col("views")).alias("seconds"),
    )

    # Each transition contributes to the metrics of both its target page and its source page.
    is_target = col("side") == 0
    traffic = (
        transitions.select(
            "*", posexplode(array("page_id", "from_page")).alias("side", "page")
        )
        .filter(col("page").isNotNull())
        .groupBy(col("page").alias("page_id"))
        .agg(
            sum_if(is_target, "views").alias("view_count"),
            sum_if(col("from_page").isNull(), "views").alias("entry_count"),
            (sum_if(is_target, "views") - sum_if(~is_target, "views")).alias(
                "exit_count"
            ),
            try_divide(
                sum_if(~is_target, "seconds"), sum_if(~is_target, "dwells")
            ).alias("mean_dwell"),
        )
    )
    bounces = (
        views.groupBy("session_id")
        .agg(count("*").alias("views"), F.min("page_id").alias("page_id"))
        .filter(col("views") == 1)
        .groupBy("page_id")
        .agg(count("*").alias("bounce_count"))
    )
    return (
        traffic.join(bounces, "page_id", "left")
        .fillna(0, ["bounce_count"])
        .select(
            "page_id",
            "view_count",
            "entry_count",
            "exit_count",
            "bounce_count",
            "mean_dwell",
        )
    )


def get_top_paths(
    views: DataFrame, path_length: int = 4, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` most frequent paths of `path_length` pages, ignoring page reloads."""
    session_key = ["session_id"]
    order_by = ["action_second", "page_id"]
    steps = views.select(*session_key, *order_by).distinct().withColumn("times", lit(1))
    depth = path_length - 1
    is_hot = is_hot_session(views)
    history = with_lagged_values(
        steps,
        session_key,
        order_by,
        "page_id",
        "times",
        depth,
        session_key,
        collapse_runs=True,
        busy=is_hot,
    )
    page_cols = [*[f"previous_{n}" for n in range(depth, 0, -1)], "page_id"]
    paths = (
        filter_not_null(history, page_cols[0])
        .groupBy(concat_ws(",", *page_cols).alias("page_path"))
        .agg(
            F.sum("times").alias("path_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    ranked = get_top_n_per_group(
        paths, [], [desc("path_count"), "page_path"], top_n, "path_rank"
    )
    return ranked.select("page_path", "path_rank", "path_count", "session_count")
