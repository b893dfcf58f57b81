"""RFM-style buyer scoring by purchase recency, frequency and volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode_outer,
    lit,
    when,
)

from footfall.functions.numbers import integer_divide
from footfall.functions.text import id_list
from footfall.functions.times import epoch_to_date
from footfall.runtime import materialize
from footfall.sources.actions import filter_not_null, get_timed_actions

SCORE_LEVELS = 5


def compute_buyer_scores(
    actions: DataFrame, num_levels: int = SCORE_LEVELS
) -> DataFrame:
    """Score each buyer's payment recency, payment count and item count from 1 to `num_levels`.

    Scores are based on the exact fraction of buyers with a strictly worse value, so ties get the
    same score. The fractions come from a histogram of the values, which avoids sorting the buyers.
    """
    timed_actions = get_timed_actions(actions, "user_id")
    as_of_date = timed_actions.agg(epoch_to_date(F.max("action_second"))).scalar()
    paid_items = filter_not_null(timed_actions, "pay_product_ids").select(
        "user_id",
        "action_second",
        explode_outer(id_list(col("pay_product_ids"))).alias("item"),
    )
    buyers = materialize(
        paid_items.groupBy("user_id", "action_second")
        .agg(count_distinct("item").alias("items"))
        .groupBy("user_id")
        .agg(
            epoch_to_date(F.max("action_second")).alias("last_day"),
            count("*").alias("pay_count"),
            F.sum("items").alias("item_count"),
        )
        .withColumn("recency_days", datediff(as_of_date, "last_day"))
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("pay_count"),
        "volume_score": col("item_count"),
    }
    scores = [
        _quantile_score(buyers, metric, num_levels).alias(name)
        for name, metric in metrics.items()
    ]
    return buyers.select("user_id", "recency_days", "pay_count", "item_count", *scores)


def _quantile_score(buyers: DataFrame, metric: Column, num_levels: int) -> Column:
    """Map `metric` to a quantile score from 1 to `num_levels` using each level's lower bound."""
    count_below = F.sum("count").over(Window.orderBy("merit")) - col("count")
    level = 1 + integer_divide(
        num_levels * count_below, F.sum("count").over(Window.partitionBy())
    )
    histogram = buyers.groupBy(metric.alias("merit")).count().withColumn("level", level)
    thresholds = sorted(
        histogram.groupBy("level").agg(F.min("merit")).collect(), reverse=True
    )
    return coalesce(
        *[when(metric >= threshold, level) for level, threshold in thresholds], lit(1)
    )
