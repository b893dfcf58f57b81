"""Category reports built from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.categories import audience, baskets, ranking
from footfall.runtime import resolve_output_folder
from footfall.sessions.selection import select_sessions
from footfall.sessions.summary import session_actions, get_session_details
from footfall.sinks.partitions import publish_table, replace_partitions, write_task_rows
from footfall.sources.actions import count_funnel_stages
from footfall.sources.tables import Source, Warehouse
from footfall.sources.tasks import get_valid_tasks


def category_counts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count clicks, orders and payments per category."""
    return count_funnel_stages(Warehouse(spark, data_dir).actions, "category")


def top_categories(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the top ten categories among the sessions selected by each session task."""
    warehouse = Warehouse(spark, data_dir)
    tasks = get_valid_tasks(warehouse.tasks, "session")
    selected_sessions = select_sessions(warehouse.actions, warehouse.users, tasks)
    counts = ranking.count_category_actions_per_task(
        warehouse.actions, selected_sessions, tasks
    )
    return write_task_rows(
        ranking.get_top_categories(counts, "task_id"),
        f"{resolve_output_folder(spark, output_dir, 'categories')}/top10_category",
        [task.task_id for task in tasks],
    )


def top_category_sessions(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten most active sessions in each of the top ten categories."""
    actions = session_actions(Warehouse(spark, data_dir).actions)
    path = f"{resolve_output_folder(spark, output_dir, 'categories')}/top10_category_session"
    return publish_table(ranking.get_overall_top_sessions(actions), path)


def top_session_detail(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish all actions from the most active sessions in the top ten categories."""
    actions = session_actions(Warehouse(spark, data_dir).actions)
    path = f"{resolve_output_folder(spark, output_dir, 'categories')}/session_detail"
    return publish_table(
        get_session_details(actions, ranking.get_overall_top_sessions(actions)), path
    )


def segment_top_categories(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the top ten categories per sex and ten-year age band."""
    warehouse = Warehouse(spark, data_dir)
    return ranking.get_top_categories_per_segment(warehouse.actions, warehouse.users)


def category_daily_rank_change(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each day's ten most clicked categories with a day-over-day comparison."""
    return ranking.compute_daily_rank_changes(Warehouse(spark, data_dir).actions)


def frequent_category_sets(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find sets of categories that are frequently ordered together."""
    return baskets.find_frequent_itemsets(Warehouse(spark, data_dir).actions)


def approx_rolling_active_users(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 7-day distinct users per category from stored daily sketches."""
    sketches = audience.build_daily_user_sketches(Warehouse(spark, data_dir).actions)
    path = (
        f"{resolve_output_folder(spark, output_dir, 'categories')}/category_day_users"
    )
    stored_sketches = replace_partitions(sketches, f"{path}_as_logged", "logged_day")
    return audience.estimate_rolling_users(
        publish_table(audience.merge_daily_sketches(stored_sketches), path)
    )
