"""User reports built from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime import resolve_output_folder
from footfall.sources.ad_log import parse_clicks
from footfall.sources.tables import Source, Warehouse
from footfall.users import activity, links, purge, value


def user_visit_split(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Split each user's actions into visits at inactivity gaps longer than 30 minutes."""
    return activity.sessionize_user_actions(Warehouse(spark, data_dir).actions)


def user_activity_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Build one profile per registered user from shop actions, ad clicks and the blacklist."""
    warehouse = Warehouse(spark, data_dir)
    ad_clicks = parse_clicks(warehouse.ad_messages)
    return activity.build_activity_profiles(
        warehouse.users, warehouse.actions, ad_clicks, warehouse.blacklist
    )


def user_retention_cohorts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute daily retention for each day's cohort of new users."""
    return activity.compute_retention_cohorts(Warehouse(spark, data_dir).actions)


def linked_accounts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Group accounts linked by shared sessions and count each group's blacklisted members."""
    warehouse = Warehouse(spark, data_dir)
    return links.group_linked_accounts(warehouse.actions, warehouse.blacklist)


def approx_similar_users(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find pairs of users who click similar sets of products, an indicator of click farms."""
    return links.find_similar_users(Warehouse(spark, data_dir).actions)


def buyer_value_scores(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Score each buyer from 1 to 5 on purchase recency, frequency and volume."""
    return value.compute_buyer_scores(Warehouse(spark, data_dir).actions)


def closed_account_purge(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Copy the logs and click totals without closed accounts, and return audit counts."""
    folder = resolve_output_folder(spark, output_dir, "purged")
    return purge.purge_closed_accounts(Warehouse(spark, data_dir), folder)
