"""Click abuse scoring based on behavioural similarity to blacklisted users."""

from functools import partial, reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, log, pmod, xxhash64

from footfall.ads.counts import click_minute
from footfall.functions.numbers import sum_if
from footfall.functions.times import hour_of_day
from footfall.models.classifier import fit_classifier, with_score
from footfall.runtime import materialize, run_concurrently

NUM_FOLDS = 3
NIGHT_END_HOUR = 6

_FEATURES = ["volume", "peak_minute", "minute_spread", "ad_spread", "night_share"]


def extract_click_features(clicks: DataFrame) -> DataFrame:
    """Compute per-user features for click volume, click rate, ad diversity and night-time share."""
    total_clicks = F.sum("clicks")
    return (
        clicks.groupBy("user_id", "ad_id", click_minute())
        .agg(count("*").alias("clicks"))
        .groupBy("user_id")
        .agg(
            total_clicks.alias("click_count"),
            log(total_clicks).alias("volume"),
            log(F.max("clicks")).alias("peak_minute"),
            (count("*") / total_clicks).alias("minute_spread"),
            (count_distinct("ad_id") / total_clicks).alias("ad_spread"),
            (
                sum_if(hour_of_day(col("minute")) < NIGHT_END_HOUR, "clicks")
                / total_clicks
            ).alias("night_share"),
        )
    )


def compute_abuse_scores(
    clicks: DataFrame, blacklist: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Compute an out-of-fold `abuse_score` for each user with clicks."""
    blacklisted = blacklist.groupBy("user_id").agg(lit(True).alias("is_listed"))
    users = materialize(
        extract_click_features(clicks)
        .join(blacklisted, "user_id", "left")
        .fillna(False)
    )
    fold = pmod(xxhash64("user_id"), lit(num_folds))

    def score_fold(fold_index: int) -> DataFrame:
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        model = fit_classifier(users.filter(fold != fold_index), "is_listed", assembler)
        return with_score(model, users.filter(fold == fold_index), "abuse_score")

    scored_folds = run_concurrently(
        clicks.sparkSession, *[partial(score_fold, i) for i in range(num_folds)]
    )
    return reduce(DataFrame.union, scored_folds).select(
        "user_id", "click_count", "is_listed", "abuse_score"
    )
