"""User sessionization, activity profiles and retention cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    lit,
    size,
    struct,
    timestamp_seconds,
)

from footfall.functions.times import MINUTE, epoch_to_date
from footfall.operators.joins import join_lookup
from footfall.operators.timeline import (
    aggregate_activity_spans,
    merge_spans,
    assign_visit_numbers,
)
from footfall.runtime import materialize
from footfall.sessions.summary import with_span_times
from footfall.sources.actions import (
    filter_not_null,
    action_type_counts,
    get_timed_actions,
)

VISIT_GAP_SECONDS = 30 * MINUTE


def sessionize_user_actions(
    actions: DataFrame, gap: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Split each user's actions into visits at gaps over `gap` seconds, regardless of session ID."""
    timed_actions = get_timed_actions(actions, "user_id")
    session_spans = materialize(
        aggregate_activity_spans(
            timed_actions, ["user_id", "session_id"], "action_second", gap
        )
    )
    bucket_spans = assign_visit_numbers(
        merge_spans(session_spans, "user_id", "cell"), ["user_id"], gap
    )
    visit_lookup = materialize(bucket_spans.select("user_id", "cell", "visit_no"))
    visits = (
        join_lookup(session_spans, visit_lookup, ["user_id", "cell"])
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("start_second").alias("start_second"),
            F.max("end_second").alias("end_second"),
            F.sum("step_length").alias("step_length"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    return with_span_times(visits).select(
        "user_id", "visit_no", "start_time", "end_time", "step_length", "session_count"
    )


def build_activity_profiles(
    users: DataFrame, actions: DataFrame, ad_clicks: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Summarize actions, ad clicks and blacklist status per registered user, active or not."""
    timed_actions = get_timed_actions(actions, "user_id")
    activity = timed_actions.groupBy("user_id").agg(
        count_distinct("session_id").alias("session_count"),
        size(collect_set(epoch_to_date(col("action_second"))))
        .cast("long")
        .alias("active_days"),
        timestamp_seconds(F.max("action_second")).alias("last_time"),
        *action_type_counts(),
    )
    most_clicked_category = F.min(struct(-col("count"), "click_category_id"))[
        "click_category_id"
    ]
    top_categories = (
        filter_not_null(timed_actions, "click_category_id")
        .groupBy("user_id", "click_category_id")
        .count()
        .groupBy("user_id")
        .agg(most_clicked_category.alias("top_category_id"))
    )
    ad_click_counts = ad_clicks.groupBy("user_id").agg(count("*").alias("ad_clicks"))
    blacklisted_users = blacklist.groupBy("user_id").agg(lit(True).alias("is_listed"))

    profiles = users.select("user_id")
    for features in (activity, top_categories, ad_click_counts, blacklisted_users):
        profiles = profiles.join(features, "user_id", "left")
    fill_cols = [name for name in profiles.columns if name != "top_category_id"]
    return profiles.fillna(0, fill_cols).fillna(False)


def compute_retention_cohorts(actions: DataFrame) -> DataFrame:
    """Group users into cohorts by first active day and compute each cohort's daily retention."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return (
        get_timed_actions(actions, "user_id")
        .select("user_id", epoch_to_date(col("action_second")).alias("day"))
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
