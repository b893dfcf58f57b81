"""Behavioural segmentation of sessions using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log1p

from footfall.runtime import materialize, run_concurrently
from footfall.sessions.summary import aggregate_session_spans
from footfall.sources.actions import action_type_counts

NUM_SEGMENTS = 6
NUM_INITIALIZATIONS = 4
FEATURE_COLUMNS = (
    "visit_length",
    "step_length",
    "search_count",
    "click_count",
    "order_count",
    "pay_count",
)


def segment_sessions(
    timed_actions: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    num_initializations: int = NUM_INITIALIZATIONS,
) -> DataFrame:
    """Return each session's `FEATURE_COLUMNS` and `segment_id`, clustering on log1p features.

    Many sessions have identical features, so k-means is fitted on distinct feature vectors weighted
    by session count. The lowest-cost model of `num_initializations` random restarts is used.
    """
    sessions = materialize(
        aggregate_session_spans(timed_actions, *action_type_counts()).select(
            "session_id", *FEATURE_COLUMNS
        )
    )
    feature_vector = array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    training_data = materialize(
        sessions.groupBy(*FEATURE_COLUMNS)
        .count()
        .withColumn("features", feature_vector)
    )
    num_segments = min(num_segments, training_data.count())
    if num_segments < 2:
        return sessions.withColumn("segment_id", lit(0))

    estimators = [
        KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=60, tol=0.005)
        for seed in range(num_initializations)
    ]
    models = run_concurrently(
        timed_actions.sparkSession,
        *[partial(estimator.fit, training_data) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(sessions.withColumn("features", feature_vector)).select(
        *sessions.columns, col("prediction").alias("segment_id")
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's session count and centroid in log1p feature space."""
    means = [
        avg(log1p(feature)).alias(f"mean_log_{feature}") for feature in FEATURE_COLUMNS
    ]
    return segmented.groupBy("segment_id").agg(
        count("*").alias("session_count"), *means
    )
