"""Entry points that backfill the streaming jobs from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_millis

from footfall.functions.times import iso_to_epoch_seconds
from footfall.runtime import resolve_output_folder
from footfall.sources.tables import Source, Warehouse
from footfall.streaming.blacklist import BlacklistJob
from footfall.streaming.replay import (
    MESSAGES,
    backfill,
    deliver,
    equal_parts,
    fail_before_saving_progress,
    next_delivery,
)
from footfall.streaming.wiring import STREAM_JOBS

SIMULATED_CRASH_DATE = "2024-03-04"


def _backfill(
    job_name: str, spark: SparkSession, data_dir: Source, output_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    job_spec = STREAM_JOBS[job_name]
    inputs = {table: warehouse.read(table) for table in job_spec.inputs}
    return backfill(
        job_spec.make(warehouse, resolve_output_folder(spark, output_dir, job_name)),
        **inputs
    )


def ad_click_stream_job(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Run the full ad pipeline and return daily statistics with each province's top ads flagged."""
    return _backfill("ads", spark, data_dir, output_dir)


def ad_click_stream_restart(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    stop_at: str = SIMULATED_CRASH_DATE,
) -> DataFrame:
    """Simulate a crash at `stop_at`, restart the job and return the per-user totals.

    The crash is the worst case: the last batch is written to the tables but not committed to the
    checkpoint, so Spark replays it. Earlier batches are not reprocessed. Subsequent runs on the
    same folder process only new data.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "restart")
    initial_job = BlacklistJob(spark, folder, warehouse.blacklist, warehouse.carryover)
    if not next_delivery(initial_job, MESSAGES):
        crash_time = timestamp_seconds(lit(iso_to_epoch_seconds(stop_at)))
        pre_crash_df = warehouse.ad_messages.filter(col("arrival_time") < crash_time)
        committed_df, in_flight_df = equal_parts(
            pre_crash_df, unix_millis("arrival_time"), 2
        )
        initial_job.catch_up(deliver(initial_job, MESSAGES, committed_df, 0))
        fail_before_saving_progress(
            initial_job, deliver(initial_job, MESSAGES, in_flight_df, 1)
        )

    restarted_job = BlacklistJob(
        spark, folder, warehouse.blacklist, warehouse.carryover
    )
    backfill(restarted_job, ad_click_log=warehouse.ad_messages)
    return restarted_job.flagged_totals()


def stream_blacklist(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the blacklist, extended with users who reach 100 clicks on one ad in one day."""
    return _backfill("blacklist", spark, data_dir, output_dir)


def stream_blacklist_filter(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Return parsed clicks, excluding malformed messages and blacklisted users."""
    return _backfill("clean-clicks", spark, data_dir, output_dir)


def stream_ad_stat(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Return running daily click counts per province, city and ad."""
    return _backfill("ad-stat", spark, data_dir, output_dir)


def stream_province_top_ads(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the three most clicked ads per province and day."""
    return _backfill("top-ads", spark, data_dir, output_dir)


def stream_ad_trend(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Return clicks per ad and minute over a one-hour window that slides every ten seconds."""
    return _backfill("ad-trend", spark, data_dir, output_dir)


def stream_ad_minute_history(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Return each ad's full per-minute history, counting clicks over an hour late separately."""
    return _backfill("ad-history", spark, data_dir, output_dir)


def stream_ad_dedup(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate ad clicks so that each is billed once."""
    return _backfill("distinct-clicks", spark, data_dir, output_dir)


def stream_session_visits(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Split each session into visits at inactivity gaps longer than 30 minutes."""
    return _backfill("visits", spark, data_dir, output_dir)


def stream_page_conversion(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Return conversion rates for the page flow from the home page to payment."""
    return _backfill("page-flow", spark, data_dir, output_dir)


def stream_area_top_products(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the three most clicked products per sales area and day."""
    return _backfill("top-products", spark, data_dir, output_dir)


def stream_ad_conversions(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Join the ad-click and action streams to find payments made within an hour after a click."""
    return _backfill("conversions", spark, data_dir, output_dir)
