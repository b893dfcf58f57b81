"""Entry points for task-driven jobs that read a directory of input tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from footfall.plans.jobs import JOBS, Results
from footfall.plans.overview import publish_overview
from footfall.plans.task_queue import TaskQueue
from footfall.runtime import resolve_output_folder
from footfall.sources.actions import STAGE_COUNT_COLUMNS
from footfall.sources.tables import Source, Warehouse
from footfall.sources.tasks import find_task, parse_parameters, get_valid_tasks


def _run_task(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None,
    task_type: str,
    task_id: int | None,
) -> Results:
    """Run the task with `task_id`, defaulting to the first valid task of `task_type`, if any."""
    warehouse = Warehouse(spark, data_dir)
    if task_id is None:
        tasks = get_valid_tasks(warehouse.tasks, task_type)[:1]
    else:
        tasks = [find_task(warehouse.tasks, task_id, task_type)]
    return JOBS[task_type](
        warehouse, tasks, resolve_output_folder(spark, output_dir, "tasks")
    )


def task_params(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each stored task's parsed parameters and whether the task is valid."""
    return parse_parameters(Warehouse(spark, data_dir).tasks).drop("problem")


def session_report_job(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    task_id: int | None = None,
) -> DataFrame:
    """Run a session task and return the top sessions per top category from its output tables."""
    results = _run_task(spark, data_dir, output_dir, "session", task_id)
    detail_counts = results["session_detail"].groupBy("task_id", "session_id").count()
    sample_counts = results["session_random_extract"].groupBy("task_id").count()
    return (
        results["top10_category_session"]
        .withColumnRenamed("click_count", "session_clicks")
        .join(results["top10_category"], ["task_id", "category_id"])
        .join(
            detail_counts.withColumnRenamed("count", "detail_rows"),
            ["task_id", "session_id"],
        )
        .join(results["session_aggr_stat"], "task_id")
        .join(sample_counts, "task_id", "left")
        .select(
            "task_id",
            "category_id",
            "session_id",
            *STAGE_COUNT_COLUMNS,
            "session_clicks",
            "detail_rows",
            "session_count",
            coalesce("count", lit(0)).alias("sampled_count"),
        )
    )


def page_conversion_job(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    task_id: int | None = None,
) -> DataFrame:
    """Run a page task and return the conversion rates it wrote."""
    return _run_task(spark, data_dir, output_dir, "page", task_id)[
        "page_split_convert_rate"
    ]


def area_top_products_job(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    task_id: int | None = None,
) -> DataFrame:
    """Run a product task and return the top products per area it wrote."""
    return _run_task(spark, data_dir, output_dir, "product", task_id)[
        "area_top3_product"
    ]


def task_queue_run(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Run the first valid task as a smoke test, then resume the rest from a new queue."""
    warehouse = Warehouse(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir, "tasks")
    TaskQueue(warehouse, output_folder).run(max_tasks=1)
    queue = TaskQueue(warehouse, output_folder)
    queue.run()
    return queue.summary()


def catalog_report_job(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    table: str = "",
) -> DataFrame:
    """Publish the daily traffic overview to the catalog as `table`, generating a name if omitted.

    The inputs are registered as temporary views for the run, and the job reads them by name.
    """
    warehouse = Warehouse(spark, data_dir)
    run_id = uuid.uuid4().hex
    views = {
        f"{source_table}_{run_id}": source_table
        for source_table in ("user_visit_action", "user_info", "product_info")
    }
    table = table or f"daily_overview_{run_id}"
    location = f"{resolve_output_folder(spark, output_dir, 'overview')}/{table}"
    try:
        for view, source_table in views.items():
            warehouse.read(source_table).createTempView(view)
        return publish_overview(spark, table, *views, location=location)
    finally:
        for view in views:
            spark.catalog.dropTempView(view)
