"""Load raw logs into typed, date-partitioned tables. Invalid rows are quarantined, not dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from footfall.functions.text import id_list
from footfall.functions.times import (
    date_key,
    epoch_to_date,
    is_valid_timestamp,
    is_partition_date,
    minute_key,
    parse_clock,
)
from footfall.runtime import run_concurrently
from footfall.sessions.summary import session_actions
from footfall.sinks.partitions import (
    append_new_rows,
    replace_partitions,
    list_partitions,
)
from footfall.sources.ad_log import get_malformed_messages, parse_clicks
from footfall.sources.tables import check_schema

# Maps each id list column of an action to the name of its count column in the load summary.
ID_LIST_COLUMNS = {
    "order_category_ids": "order_categories",
    "order_product_ids": "order_products",
    "pay_category_ids": "pay_categories",
    "pay_product_ids": "pay_products",
}


def load_actions(actions: DataFrame, output_folder: str) -> tuple[DataFrame, DataFrame]:
    """Write valid actions with parsed times and id lists, and quarantine the rest with a `verdict`.

    Each date in `actions` overwrites that partition in both tables. Returns both stored tables.
    """
    actions = check_schema(actions, "user_visit_action")
    # Invalid date strings must not become directory names, so route them to the null partition.
    log_date = col("action_date")
    is_valid_date = is_partition_date(log_date)
    date_cols = {
        "action_date": when(is_valid_date, log_date),
        "stray_date": when(~is_valid_date, log_date),
    }
    partition_dates = [
        row[0] for row in actions.select(date_cols["action_date"]).distinct().collect()
    ]
    typed_cols = {name: id_list(col(name)) for name in ID_LIST_COLUMNS}
    typed_cols["action_time"] = timestamp_seconds("action_second")
    accepted = session_actions(actions).withColumns(typed_cols).drop("action_second")
    rejection_reason = when(col("session_id").isNull(), "no_session").when(
        ~is_valid_timestamp(col("action_time")), "bad_time"
    )
    rejected = actions.withColumn("verdict", rejection_reason).filter(
        col("verdict").isNotNull()
    )

    def write_table(df: DataFrame, table: str) -> DataFrame:
        output_df = df.withColumns(date_cols)
        stored = replace_partitions(
            output_df, f"{output_folder}/{table}", "action_date", partition_dates
        )
        return stored.withColumn("action_date", coalesce(log_date, "stray_date")).drop(
            "stray_date"
        )

    stored, quarantined = run_concurrently(
        actions.sparkSession,
        lambda: write_table(accepted, "actions"),
        lambda: write_table(rejected, "actions_quarantine"),
    )
    return stored, quarantined


def summarize_load(stored: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count rows per date and `verdict`, adding the time range and id counts for accepted rows."""
    accepted_stats = stored.groupBy(
        "action_date", lit("accepted").alias("verdict")
    ).agg(
        count("*").alias("row_count"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        *[
            coalesce(F.sum(array_size(ids_col)), lit(0)).alias(count_col)
            for ids_col, count_col in ID_LIST_COLUMNS.items()
        ],
    )
    rejected_stats = quarantined.groupBy("action_date", "verdict").agg(
        count("*").alias("row_count")
    )
    return accepted_stats.unionByName(rejected_stats, allowMissingColumns=True)


def _event_day() -> Column:
    return epoch_to_date(parse_clock(col("action_time"))).alias("event_day")


def compact_actions(actions: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with deduplicated actions, partitioned by event date."""
    deduplicated = (
        check_schema(actions, "user_visit_action").distinct().select("*", _event_day())
    )
    existing_partitions = list_partitions(actions.sparkSession, path, "event_day")
    return replace_partitions(deduplicated, path, "event_day", existing_partitions)


def summarize_compaction(actions: DataFrame, compacted: DataFrame) -> DataFrame:
    """Count input rows, output rows and output rows with a different log date, per event date."""
    event_day = col("event_day")
    has_date_mismatch = event_day.isNotNull() & ~col("action_date").eqNullSafe(
        event_day.cast("string")
    )
    input_rows = actions.select(
        _event_day(), lit(False).alias("stored"), lit(False).alias("moved")
    )
    return (
        input_rows.union(compacted.select(event_day, lit(True), has_date_mismatch))
        .groupBy(event_day)
        .agg(
            count_if(~col("stored")).alias("rows_in"),
            count_if("stored").alias("rows_out"),
            count_if("moved").alias("rows_moved"),
        )
    )


def load_ad_messages(
    messages: DataFrame, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write parsed clicks by click date, and quarantine raw malformed messages by arrival date.

    Only messages that are not already stored are appended, so loads are idempotent and may overlap
    or include late-arriving clicks. Returns both stored tables.
    """
    clicks = parse_clicks(messages).select(
        "message_id",
        "arrival_time",
        "click_time",
        "province",
        "city",
        "user_id",
        "ad_id",
        col("click_day").cast("string").alias("click_date"),
        date_key(col("click_day")).alias("date_key"),
        minute_key(col("click_second")).alias("minute_key"),
    )
    rejected = get_malformed_messages(messages).withColumn(
        "arrival_day", epoch_to_date(unix_seconds("arrival_time"))
    )
    path = f"{output_folder}/ad_clicks"
    stored, quarantined = run_concurrently(
        messages.sparkSession,
        lambda: append_new_rows(clicks, path, "click_date", "message_id"),
        lambda: append_new_rows(
            rejected, f"{path}_quarantine", "arrival_day", "message_id"
        ),
    )
    return stored, quarantined
