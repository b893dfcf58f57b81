"""The session, page and product jobs.

Each job runs any number of tasks of its type, sharing scans of the action log between them. It
writes their rows to shared tables under `folder`, partitioned by `task_id`, and returns those rows
keyed by table name. Rerunning a task overwrites only its own partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from footfall.categories.ranking import (
    get_top_categories,
    get_top_sessions_per_category,
    count_category_actions_per_task,
)
from footfall.pages.conversion import compute_conversion_rates, format_conversion_rates
from footfall.products.areas import get_top_products_per_area
from footfall.runtime import cached, materialize, run_concurrently, shared
from footfall.sessions.lengths import compute_length_distribution
from footfall.sessions.sampling import summarize_sampled_sessions, sample_within_budget
from footfall.sessions.selection import select_sessions
from footfall.sessions.summary import session_actions, get_session_details
from footfall.sinks.partitions import write_task_rows
from footfall.sources.tables import Warehouse
from footfall.sources.tasks import Task, filter_by_task_dates, per_task

Results = dict[str, DataFrame]


class _ResultWriter:
    """Writes result tables for a batch of tasks and tracks the written rows by table name."""

    def __init__(self, folder: str, tasks: Sequence[Task]):
        self._folder = folder
        self._task_ids = [task.task_id for task in tasks]
        self.written: Results = {}

    def __call__(self, table: str, df: DataFrame) -> DataFrame:
        self.written[table] = write_task_rows(
            df, f"{self._folder}/{table}", self._task_ids
        )
        return self.written[table]


def run_session_tasks(
    shop: Warehouse, tasks: Sequence[Task], folder: str, seed: int = 0
) -> Results:
    """Write length statistics, a sample, top categories, their top sessions and session details.

    The log is scanned three times: to select sessions, count their categories and export actions.
    """
    write = _ResultWriter(folder, tasks)
    session_key = ["task_id", "session_id"]
    # The users table is sized before the join, so materialize it to read and deduplicate it once.
    selected_sessions = materialize(
        select_sessions(shop.actions, materialize(shop.users), tasks).select(
            *session_key, "start_second", "visit_length", "step_length"
        )
    )

    def write_category_rankings() -> DataFrame:
        with cached(
            count_category_actions_per_task(shop.actions, selected_sessions, tasks)
        ) as counts:
            top_categories = write(
                "top10_category", get_top_categories(counts, "task_id")
            )
            return write(
                "top10_category_session",
                get_top_sessions_per_category(counts, top_categories, "task_id"),
            )

    top_sessions, sampled_sessions, _ = run_concurrently(
        shop.spark,
        write_category_rankings,
        lambda: materialize(
            sample_within_budget(selected_sessions, "task_id", seed=seed)
        ),
        lambda: write(
            "session_aggr_stat", compute_length_distribution(selected_sessions, tasks)
        ),
    )

    export_sessions = top_sessions.select(*session_key).union(
        sampled_sessions.select(*session_key)
    )
    # Filter to the few exported sessions before validating timestamps and replicating per task.
    export_actions = filter_by_task_dates(shop.actions, tasks).join(
        broadcast(export_sessions), "session_id", "semi"
    )
    task_actions = per_task(session_actions(shared(export_actions)), tasks)
    details = write(
        "session_detail", get_session_details(task_actions, export_sessions, "task_id")
    )
    write(
        "session_random_extract",
        summarize_sampled_sessions(sampled_sessions, details, "task_id"),
    )
    return write.written


def run_page_tasks(shop: Warehouse, tasks: Sequence[Task], folder: str) -> Results:
    """Write the conversion rates for each task's page flow."""
    write = _ResultWriter(folder, tasks)
    write(
        "page_split_convert_rate",
        format_conversion_rates(compute_conversion_rates(shop.actions, tasks)),
    )
    return write.written


def run_product_tasks(shop: Warehouse, tasks: Sequence[Task], folder: str) -> Results:
    """Write the three most clicked products per sales area in each task's date range."""
    write = _ResultWriter(folder, tasks)
    top_products = get_top_products_per_area(
        shop.actions, shop.cities, shop.products, tasks
    )
    write("area_top3_product", top_products)
    return write.written


JOBS = {
    "session": run_session_tasks,
    "page": run_page_tasks,
    "product": run_product_tasks,
}

MAIN_TABLES = {
    "session": "top10_category",
    "page": "page_split_convert_rate",
    "product": "area_top3_product",
}
