"""Ad reports built from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from footfall.ads import abuse, audience, counts, edits
from footfall.ads.loads import StatLoader, TopAdsLoader, UserCountLoader
from footfall.functions.times import iso_to_epoch_seconds, floor_to_multiple
from footfall.runtime import resolve_output_folder
from footfall.sinks.partitions import replace_partitions
from footfall.sources.actions import get_distinct_payments
from footfall.sources.ad_log import parse_clicks
from footfall.sources.loads import enumerate_loads, split_into_loads
from footfall.sources.tables import Source, Warehouse

LOAD_BOUNDARIES = ("2024-03-02 12:00", "2024-03-07 12:00")


def _get_allowed_clicks(warehouse: Warehouse) -> DataFrame:
    return counts.allowed_clicks(warehouse.ad_messages, warehouse.blacklist)


def ad_province_top3(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Recompute the three most clicked ads per day and province from the stored log.

    Only `ad_blacklist` applies, so this validates the `top-ads` stream, not the whole ad job.
    """
    clicks = _get_allowed_clicks(Warehouse(spark, data_dir))
    return counts.top_ads(counts.count_daily_clicks(clicks, "province", "ad_id"))


def ad_click_trend(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Recompute each ad's clicks per minute over the last hour of the stored log.

    Only `ad_blacklist` applies, so this validates the `ad-trend` stream, not the whole ad job.
    """
    warehouse = Warehouse(spark, data_dir)
    last_slide_start = floor_to_multiple(
        F.max(counts.arrival_second()), counts.TREND_SLIDE
    )
    window_start = last_slide_start + counts.TREND_SLIDE - counts.TREND_WINDOW
    cutoff = timestamp_seconds(
        lit(warehouse.ad_messages.agg(window_start).first()[0] or 0)
    )
    recent_clicks = _get_allowed_clicks(warehouse).filter(col("arrival_time") >= cutoff)
    return counts.aggregate_click_trend(
        recent_clicks.select(
            counts.click_minute(), "ad_id", lit(1).alias("click_count")
        )
    )


def ad_user_count_merge(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    load_id: int = 1,
) -> DataFrame:
    """Merge click counts per day, user and ad into the stored totals and return the changes."""
    warehouse = Warehouse(spark, data_dir)
    loader = UserCountLoader(
        spark, resolve_output_folder(spark, output_dir, "ads"), warehouse.carryover
    )
    loader.apply(load_id, parse_clicks(warehouse.ad_messages))
    return loader.changes(load_id)


def ad_stat_upsert(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    boundaries: Sequence[str] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Upsert daily clicks per province, city and ad in incremental loads split at `boundaries`."""
    loader = StatLoader(spark, resolve_output_folder(spark, output_dir, "ads"))
    return _run_incremental_loads(loader, Warehouse(spark, data_dir), boundaries)


def province_top_ads_replace(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    boundaries: Sequence[str] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Build the top three ads per day and province in incremental loads split at `boundaries`."""
    loader = TopAdsLoader(spark, resolve_output_folder(spark, output_dir, "ads"))
    return _run_incremental_loads(loader, Warehouse(spark, data_dir), boundaries)


def _run_incremental_loads(
    loader: StatLoader | TopAdsLoader, warehouse: Warehouse, boundaries: Sequence[str]
) -> DataFrame:
    cutoffs = [
        timestamp_seconds(lit(iso_to_epoch_seconds(boundary)))
        for boundary in boundaries
    ]
    loads = split_into_loads(warehouse.ad_messages, col("arrival_time"), cutoffs)
    for load_id, messages in enumerate_loads(loads, loader.table.path):
        loader.apply(load_id, counts.allowed_clicks(messages, warehouse.blacklist))
    return loader.table.read()


def ad_count_lookup(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each click with the running total for its day, user and ad, as blacklist evidence."""
    warehouse = Warehouse(spark, data_dir)
    return abuse.add_running_click_totals(
        parse_clicks(warehouse.ad_messages), warehouse.carryover
    )


def ad_stat_restatement(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Restate daily statistics for billing, retroactively excluding all abusive users' clicks."""
    warehouse = Warehouse(spark, data_dir)
    restated = abuse.restate_daily_stats(
        parse_clicks(warehouse.ad_messages), warehouse.blacklist, warehouse.carryover
    )
    path = f"{resolve_output_folder(spark, output_dir, 'ads')}/ad_stat_restated"
    return replace_partitions(restated, path, "date_key")


def ad_stat_under_edits(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count daily clicks per ad after blacklist edits, and the clicks they excluded or restored."""
    warehouse = Warehouse(spark, data_dir)
    clicks = parse_clicks(warehouse.ad_messages)
    return edits.compute_stats_with_blacklist_edits(
        clicks, warehouse.blacklist, warehouse.blacklist_edits
    )


def blacklist_threshold_sweep(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the users and clicks that would be blacklisted at each candidate daily limit."""
    warehouse = Warehouse(spark, data_dir)
    return abuse.evaluate_click_limits(
        parse_clicks(warehouse.ad_messages), warehouse.blacklist
    )


def ad_click_bursts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find users who click one ad at least ten times in a minute, which a daily limit can miss."""
    return abuse.detect_click_bursts(
        parse_clicks(Warehouse(spark, data_dir).ad_messages)
    )


def ad_trend_spikes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find minutes in which an ad's clicks spike above its average for the previous hour."""
    return abuse.detect_click_spikes(_get_allowed_clicks(Warehouse(spark, data_dir)))


def ad_pay_attribution(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count payments per ad, using last-click attribution with a 24-hour lookback window."""
    warehouse = Warehouse(spark, data_dir)
    return audience.attribute_payments(
        _get_allowed_clicks(warehouse), get_distinct_payments(warehouse.actions)
    )


def ad_audience_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each ad's clicks, reach and repeat users by sex and ten-year age band."""
    warehouse = Warehouse(spark, data_dir)
    return audience.build_audience_profile(
        _get_allowed_clicks(warehouse), warehouse.users
    )


def approx_ad_reach(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate each ad's distinct users, per province and overall."""
    return audience.estimate_reach(_get_allowed_clicks(Warehouse(spark, data_dir)))


def approx_ad_audience_overlap(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate the audience overlap for each pair of the twenty most clicked ads."""
    return audience.estimate_audience_overlap(
        _get_allowed_clicks(Warehouse(spark, data_dir))
    )
