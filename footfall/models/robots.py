"""Unsupervised scoring of sessions for robot-like behaviour."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log,
    percentile,
    posexplode,
)

from footfall.categories.ranking import get_top_categories
from footfall.functions.numbers import sum_if
from footfall.functions.times import MINUTE, floor_to_multiple
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize
from footfall.sources.actions import filter_not_null, count_funnel_stages

# A session at this scaled distance above the median scores 0.5 and is classified as a robot.
ROBOT_DISTANCE_THRESHOLD = 6.0
MIN_SPREAD = 0.5
HISTOGRAM_DECIMALS = 3


def compute_robot_scores(
    timed_actions: DataFrame, distance_threshold: float = ROBOT_DISTANCE_THRESHOLD
) -> DataFrame:
    """Return each session's metrics, a `robot_score` from 0 to 1, and an `is_robot` flag.

    Robots tend to exceed humans on four features: action count, active minutes, peak actions per
    minute and clicks per product. Each is log-transformed, centred on the median and scaled by the
    spread from the median to the 90th percentile, which is robust to the robots' outlying values.
    """
    sessions = materialize(_compute_session_metrics(timed_actions))
    features = [
        log("step_length"),
        log("active_minutes"),
        log("peak_per_minute"),
        log("clicks_per_product"),
    ]
    quantiles = _compute_median_and_p90(sessions, features)

    def compute_scaled_excess(index: int, feature: Column) -> Column:
        median, p90 = quantiles.get(index, (0.0, 0.0))
        return greatest(feature - median, lit(0.0)) / max(p90 - median, MIN_SPREAD)

    squared_distance = reduce(
        add, [compute_scaled_excess(*pair) ** 2 for pair in enumerate(features)]
    )
    score = squared_distance / (squared_distance + distance_threshold**2)
    return sessions.withColumn("robot_score", score).withColumn(
        "is_robot", score >= 0.5
    )


def _compute_median_and_p90(
    sessions: DataFrame, features: list[Column]
) -> dict[int, list[float]]:
    """Return the median and 90th percentile of each feature, keyed by feature index.

    Percentiles are computed from histograms, which aggregate in parallel and are small in log scale.
    """
    rounded = array(*[F.round(feature, HISTOGRAM_DECIMALS) for feature in features])
    values = sessions.select(posexplode(rounded).alias("sign", "value"))
    quantiles = percentile("value", [0.5, 0.9], col("count"))
    return dict(
        values.groupBy("sign", "value").count().groupBy("sign").agg(quantiles).collect()
    )


def _compute_session_metrics(timed_actions: DataFrame) -> DataFrame:
    activity_metrics = (
        timed_actions.groupBy(
            "session_id", floor_to_multiple(col("action_second"), MINUTE)
        )
        .count()
        .groupBy("session_id")
        .agg(
            F.sum("count").alias("step_length"),
            count("*").alias("active_minutes"),
            F.max("count").alias("peak_per_minute"),
        )
    )
    click_metrics = (
        filter_not_null(timed_actions, "click_product_id")
        .groupBy("session_id")
        .agg(
            (count("*") / count_distinct("click_product_id")).alias(
                "clicks_per_product"
            )
        )
    )
    return activity_metrics.join(click_metrics, "session_id", "left").fillna(
        1.0, ["clicks_per_product"]
    )


def exclude_robot_sessions(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the actions of sessions that `compute_robot_scores` classified as robots."""
    robot_sessions = scores.filter("is_robot").select("session_id")
    return join_lookup(actions, robot_sessions, "session_id", "anti").select(
        *actions.columns
    )


def compute_robot_impact_by_category(
    timed_actions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each category's total clicks, robot clicks and top-ten rank with and without robots."""
    robot_sessions = materialize(
        scores.filter("is_robot").select("session_id", "is_robot")
    )
    flagged_actions = join_lookup(
        timed_actions, robot_sessions, "session_id", "left"
    ).fillna(False, "is_robot")
    counts = materialize(count_funnel_stages(flagged_actions, "category", "is_robot"))
    impact = counts.groupBy("category_id").agg(
        F.sum("click_count").alias("click_count"),
        sum_if(col("is_robot"), "click_count").alias("robot_clicks"),
    )
    for rank_column, counts_to_rank in (
        ("reported_rank", counts),
        ("human_rank", counts.filter("not is_robot")),
    ):
        top_categories = get_top_categories(counts_to_rank).select(
            "category_id", col("category_rank").alias(rank_column)
        )
        impact = impact.join(broadcast(top_categories), "category_id", "left")
    return impact
