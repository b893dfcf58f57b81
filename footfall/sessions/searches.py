"""Search analytics: frequent keywords, click attribution and the purchase funnel."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    spark_partition_id,
    when,
)

from footfall.functions.times import epoch_to_date
from footfall.operators.joins import join_lookup
from footfall.operators.timeline import join_as_of
from footfall.runtime import materialize
from footfall.sources.actions import action_type_conditions, filter_not_null

SKETCH_GROUPS = 1024


def find_frequent_keywords(actions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find keywords with at least `min_share` of all searches, using a frequent-items sketch.

    The sketch has a fixed size, so the long tail of keywords is never shuffled. Its error is below
    a quarter of `min_share`; keywords within that margin of the threshold are also returned.
    Per-partition sketches are merged in groups first, so no single task merges them all.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        actions.filter(action_type_conditions()["search"])
        .groupBy((spark_partition_id() % SKETCH_GROUPS).alias("group"))
        .agg(
            expr(f"approx_top_k_accumulate(search_keyword, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("searches"),
        )
    )
    estimate_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    estimates = partial_sketches.groupBy(col("searches") > 0).agg(
        expr(estimate_expr).alias("keywords"), F.sum("searches").alias("total_searches")
    )
    return estimates.select(
        inline("keywords").alias("search_keyword", "approx_count"), "total_searches"
    ).filter(col("approx_count") >= col("total_searches") * (0.75 * min_share))


def attribute_clicks_to_keywords(timed_actions: DataFrame) -> DataFrame:
    """Count searches and clicks per keyword, using last-touch attribution within each session."""
    conditions = action_type_conditions()
    searches = timed_actions.filter(conditions["search"])
    clicks = (
        timed_actions.filter(conditions["click"])
        .groupBy("session_id", "action_second", "click_product_id")
        .agg(count("*").alias("clicks"))
    )
    attributed_clicks = join_as_of(
        clicks, searches, ["session_id"], "action_second", "search_keyword"
    )
    click_events = filter_not_null(attributed_clicks, "search_keyword").select(
        "search_keyword", "click_product_id", "clicks", lit(0).alias("searches")
    )
    search_events = searches.select("search_keyword", lit(1).alias("searches"))
    return (
        click_events.unionByName(search_events, allowMissingColumns=True)
        .groupBy("search_keyword")
        .agg(
            F.sum("searches").alias("search_count"),
            coalesce(F.sum("clicks"), lit(0)).alias("click_count"),
            count_distinct("click_product_id").alias("product_count"),
        )
    )


def compute_purchase_funnel(timed_actions: DataFrame) -> DataFrame:
    """Count the sessions reaching each funnel stage (search, click, order, pay) per start day.

    A session converts if its first click after its first search is no later than its last
    order before its last payment. This check needs two aggregations and no sort.
    """
    action_second = col("action_second")
    time_by_type = {
        action_type: when(condition, action_second)
        for action_type, condition in action_type_conditions().items()
    }
    session_bounds = materialize(
        timed_actions.groupBy("session_id").agg(
            epoch_to_date(F.min(action_second)).alias("start_day"),
            F.min(time_by_type["search"]).alias("first_search"),
            F.max(time_by_type["pay"]).alias("last_pay"),
        )
    )
    early_stages = session_bounds.groupBy("start_day").agg(
        count("*").alias("session_count"), count("first_search").alias("searched")
    )

    clicks_and_orders = timed_actions.filter(
        time_by_type["click"].isNotNull() | time_by_type["order"].isNotNull()
    )
    first_click = F.min(
        when(action_second >= col("first_search"), time_by_type["click"])
    )
    last_paid_order = F.max(
        when(action_second <= col("last_pay"), time_by_type["order"])
    )
    stage_flags = (
        join_lookup(
            clicks_and_orders,
            filter_not_null(session_bounds, "first_search"),
            "session_id",
        )
        .groupBy("start_day", "session_id")
        .agg(
            first_click.isNotNull().alias("clicked"),
            (first_click <= F.max(time_by_type["order"])).alias("ordered"),
            (first_click <= last_paid_order).alias("paid"),
        )
    )
    late_stages = stage_flags.groupBy("start_day").agg(
        *[count_if(stage).alias(stage) for stage in ("clicked", "ordered", "paid")]
    )
    return early_stages.join(late_stages, "start_day", "left").fillna(0)
