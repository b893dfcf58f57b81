"""Entry points for load jobs and audits that read a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.quality import audits, loading
from footfall.runtime import resolve_output_folder
from footfall.sources.tables import Source, Warehouse


def action_log_load(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate the action log, write it by date, and count accepted and quarantined rows."""
    actions = Warehouse(spark, data_dir).read_checked("user_visit_action")
    tables = loading.load_actions(
        actions, resolve_output_folder(spark, output_dir, "actions")
    )
    return loading.summarize_load(*tables)


def action_log_compact(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the action log and rewrite it partitioned by event date."""
    actions = Warehouse(spark, data_dir).actions
    path = f"{resolve_output_folder(spark, output_dir, 'actions')}/actions_by_event_day"
    return loading.summarize_compaction(actions, loading.compact_actions(actions, path))


def ad_log_parse(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Store the ad log as typed clicks, quarantine malformed lines, and list every message."""
    messages = Warehouse(spark, data_dir).ad_messages
    clicks, rejected = loading.load_ad_messages(
        messages, resolve_output_folder(spark, output_dir, "ads")
    )
    click_cols = clicks.drop("message_id", "arrival_time").columns
    return clicks.select(
        "message_id", lit(True).alias("well_formed"), *click_cols
    ).unionByName(
        rejected.select("message_id", lit(False).alias("well_formed")),
        allowMissingColumns=True,
    )


def action_lateness_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count late, same-day and early actions by comparing event time with log date."""
    return audits.audit_lateness(Warehouse(spark, data_dir).actions)


def join_loss_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the actions per day that the user, city and product lookup joins drop."""
    warehouse = Warehouse(spark, data_dir)
    return audits.audit_lookup_coverage(
        warehouse.actions, warehouse.users, warehouse.cities, warehouse.products
    )
