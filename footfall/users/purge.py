"""Purge closed accounts from copies of the logs and click totals."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_seconds,
    when,
)

from footfall.functions.times import format_date
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize, run_concurrently
from footfall.sinks.partitions import publish_table
from footfall.sources.actions import filter_not_null
from footfall.sources.ad_log import extract_user_id
from footfall.sources.tables import Warehouse


def purge_closed_accounts(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write purged copies of three tables to `folder` and return audit counts per table and day.

    An account is closed if it is missing from `user_info`. Its rows are removed, along with the
    anonymous actions of any session it was active in. Malformed ad log lines have no user ID and
    are retained. The inputs are not modified, and output from a previous run is moved to
    `_superseded`; expire both to complete the erasure.
    """
    open_accounts = (
        warehouse.read("user_info").select(col("user_id").alias("account")).distinct()
    )
    open_accounts = materialize(open_accounts.withColumn("is_open", lit(True)))

    def mark_closed_accounts(df: DataFrame, account_id: Column) -> DataFrame:
        joined = join_lookup(
            df.withColumn("account", account_id), open_accounts, "account", "left"
        )
        closed_account = when(col("is_open").isNull(), col("account"))
        return joined.withColumns(
            {"closed_account": closed_account, "is_removed": closed_account.isNotNull()}
        )

    def purge_table(table: str, marked_df: DataFrame, day: Column) -> DataFrame:
        retained_df = marked_df.filter("not is_removed").select(
            *warehouse.read(table).columns
        )
        audit = _summarize_purge(
            marked_df,
            publish_table(retained_df, f"{folder}/{table}.parquet"),
            day.alias("log_day"),
        )
        return audit.select(lit(table).alias("table_name"), "*")

    user_id = col("user_id")
    arrival_day = format_date(unix_seconds("arrival_time"))
    table_specs = [
        (
            "user_visit_action",
            _mark_anonymous_session_actions(
                mark_closed_accounts(warehouse.actions, user_id)
            ),
            col("action_date"),
        ),
        (
            "ad_click_log",
            mark_closed_accounts(warehouse.ad_messages, extract_user_id()),
            arrival_day,
        ),
        (
            "ad_click_carryover",
            mark_closed_accounts(warehouse.carryover, user_id),
            col("click_date"),
        ),
    ]
    audits = run_concurrently(
        warehouse.spark, *[partial(purge_table, *spec) for spec in table_specs]
    )
    return reduce(DataFrame.union, audits)


def _mark_anonymous_session_actions(actions: DataFrame) -> DataFrame:
    """Mark anonymous actions for removal if their session has an action that is already marked."""
    affected_sessions = (
        filter_not_null(actions.filter("is_removed"), "session_id")
        .select("session_id")
        .distinct()
    )
    affected_sessions = materialize(
        affected_sessions.withColumn("is_affected", lit(True))
    )
    is_affected_anonymous = col("user_id").isNull() & col("is_affected").isNotNull()
    joined = join_lookup(actions, affected_sessions, "session_id", "left")
    return joined.withColumn("is_removed", col("is_removed") | is_affected_anonymous)


def _summarize_purge(
    marked_df: DataFrame, written_df: DataFrame, day: Column
) -> DataFrame:
    """Count input rows, removed rows, written rows and distinct closed accounts per day."""
    return (
        marked_df.select(day, "is_removed", "closed_account")
        .unionByName(written_df.select(day), allowMissingColumns=True)
        .groupBy("log_day")
        .agg(
            count("is_removed").alias("rows_in"),
            count_if("is_removed").alias("rows_removed"),
            count_if(col("is_removed").isNull()).alias("rows_out"),
            count_distinct("closed_account").alias("closed_accounts"),
        )
    )
