"""Next-page prediction from the previous two pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from footfall.functions.numbers import sum_if
from footfall.operators.joins import join_lookup
from footfall.pages.steps import page_steps, with_previous_pages
from footfall.runtime import materialize
from footfall.sessions.summary import aggregate_session_spans
from footfall.sources.actions import filter_not_null


def predict_next_pages(views: DataFrame, cutoff: int) -> DataFrame:
    """Predict the most frequent next page for each page pair and evaluate on later sessions.

    Sessions that start before `cutoff` (epoch seconds) form the training set. A pair not seen in
    training falls back to the most frequent successor of its second page.
    """
    spanning_sessions = materialize(
        aggregate_session_spans(views)
        .filter((col("start_second") < cutoff) & (col("end_second") >= cutoff))
        .select("session_id", lit(True).alias("straddles"))
    )
    is_training = (col("action_second") < cutoff) | col("straddles").isNotNull()
    flagged_views = join_lookup(
        views, spanning_sessions, "session_id", "left"
    ).withColumn("train", is_training)
    transition_counts = (
        filter_not_null(
            with_previous_pages(
                page_steps(flagged_views, "train"), depth=2, keep=["train"]
            ),
            "previous_2",
        )
        .groupBy(
            col("previous_2").alias("previous_page"),
            col("previous_1").alias("page"),
            col("page_id").alias("outcome"),
        )
        .agg(
            sum_if(col("train"), "views").alias("train_cases"),
            sum_if(~col("train"), "views").alias("test_cases"),
        )
    )

    def most_frequent_outcome(count_col: str, *partition_cols: str) -> Column:
        sort_key = when(col(count_col) > 0, struct(-col(count_col), "outcome"))
        return F.min(sort_key).over(Window.partitionBy(*partition_cols))["outcome"]

    backoff_count = F.sum("train_cases").over(Window.partitionBy("page", "outcome"))
    prediction = coalesce(
        most_frequent_outcome("train_cases", "page", "previous_page"),
        most_frequent_outcome("after_page", "page"),
    )
    return (
        transition_counts.repartition("page")
        .withColumn("after_page", backoff_count)
        .withColumn("predicted_page", prediction)
        .groupBy("previous_page", col("page").alias("page_id"), "predicted_page")
        .agg(
            F.sum("train_cases").alias("train_cases"),
            F.sum("test_cases").alias("test_cases"),
            sum_if(col("outcome") == col("predicted_page"), "test_cases").alias(
                "test_hits"
            ),
        )
    )
