"""Ad audience profiles, reach and overlap estimates, and payment attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from footfall.functions.numbers import SKETCH_BITS, age_band, integer_divide
from footfall.functions.times import DAY
from footfall.operators.timeline import join_as_of


def build_audience_profile(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Count clicks, users and repeat users per ad, sex and age band, for registered users only."""
    return (
        clicks.groupBy("user_id", "ad_id")
        .agg(count("*").alias("clicks"))
        .join(users, "user_id")
        .groupBy("ad_id", "sex", age_band(col("age")).alias("age_band"))
        .agg(
            F.sum("clicks").alias("click_count"),
            count("*").alias("user_count"),
            count_if(col("clicks") >= 2).alias("repeat_users"),
        )
    )


def estimate_reach(clicks: DataFrame) -> DataFrame:
    """Return each ad's clicks and estimated distinct users by province and overall (null province).

    The overall estimate merges the per-province sketches, so the clicks are sketched only once.
    """
    sketches = clicks.groupBy("ad_id", "province").agg(
        count("*").alias("clicks"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )
    return sketches.groupingSets(
        [["ad_id", "province"], ["ad_id"]], "ad_id", "province"
    ).agg(
        F.sum("clicks").alias("click_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def estimate_audience_overlap(clicks: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate the audience union and intersection for each pair of the `top_n` most clicked ads.

    A single pass builds a fixed-size Theta sketch per ad; only `top_n` sketches are then compared.
    """
    top_ad_sketches = (
        clicks.groupBy("ad_id")
        .agg(
            count("*").alias("clicks"),
            theta_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
        .orderBy(desc("clicks"), "ad_id")
        .limit(top_n)
        .agg(collect_list(struct("ad_id", "users")).alias("ads"))
    )
    union_size = theta_sketch_estimate(
        theta_union("ad.users", "other.users", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("ad.users", "other.users")
    )
    return (
        top_ad_sketches.withColumn("ad", explode("ads"))
        .select("ad", explode("ads").alias("other"))
        .filter(col("ad.ad_id") < col("other.ad_id"))
        .select(
            "ad.ad_id",
            col("other.ad_id").alias("other_ad_id"),
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )
    )


def attribute_payments(
    clicks: DataFrame, payments: DataFrame, lookback: int = DAY
) -> DataFrame:
    """Count clicks and payments per ad, using last-click attribution within `lookback` seconds.

    Payment timestamps have second precision, so click times are rounded up to a whole second.
    """
    touchpoints = clicks.select(
        "user_id",
        integer_divide(col("click_millis") + 999, lit(1000)).alias("pay_second"),
        struct("click_millis", "message_id", "ad_id").alias("click"),
    )
    payment_counts = (
        join_as_of(payments, touchpoints, ["user_id"], "pay_second", "click")
        .filter(col("click.click_millis") >= (col("pay_second") - lookback) * 1000)
        .groupBy(col("click.ad_id").alias("ad_id"))
        .agg(
            count("*").alias("pay_count"),
            count_distinct("user_id").alias("payer_count"),
        )
    )
    click_counts = clicks.groupBy("ad_id").agg(count("*").alias("click_count"))
    return click_counts.join(payment_counts, "ad_id", "left").fillna(0)
