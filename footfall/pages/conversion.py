"""Step-by-step conversion rates for page flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    lag,
    sort_array,
    struct,
)

from footfall.functions.numbers import format_rate, rounded_ratio, sum_if
from footfall.pages.steps import get_task_page_history
from footfall.runtime import create_literal_table
from footfall.sources.tasks import Task

FLOW_SCHEMA = "step_no int, from_page bigint, page_id bigint"


def get_flow_steps(flow: Sequence[int]) -> list[dict]:
    """Return a flow's transitions as steps 1, 2, ... Step 0 is any view of its first page."""
    return [
        {"step_no": n, "from_page": flow[n - 1] if n else None, "page_id": page}
        for n, page in enumerate(flow)
    ]


def build_task_flow_steps(spark: SparkSession, tasks: Sequence[Task]) -> DataFrame:
    """Build a DataFrame of every task's flow steps, as defined by `get_flow_steps`."""
    steps = [
        {"task_id": t.task_id, **step}
        for t in tasks
        for step in get_flow_steps(t.page_flow)
    ]
    return create_literal_table(spark, steps, f"task_id bigint, {FLOW_SCHEMA}")


def compute_conversion_rates(actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Compute each step's transition count and conversion rate from the previous step, per task."""
    flow_pages = sorted({page for task in tasks for page in task.page_flow})
    transitions = (
        get_task_page_history(actions, tasks)
        .filter(col("page_id").isin(flow_pages))
        .groupBy("task_id", "page_id", "previous_1")
        .agg(F.sum("views").alias("views"))
    )
    matches_step = (col("step_no") == 0) | (col("previous_1") == col("from_page"))
    counts = (
        build_task_flow_steps(actions.sparkSession, tasks)
        .join(transitions, ["task_id", "page_id"], "left")
        .groupBy("task_id", "step_no", "from_page", "page_id")
        .agg(sum_if(matches_step, "views").alias("slice_count"))
    )
    return compute_rates_from_counts(counts, "task_id")


def compute_rates_from_counts(counts: DataFrame, flow_key: str) -> DataFrame:
    """Compute conversion rates per `flow_key` from the `slice_count` of each flow step."""
    base_count = lag("slice_count").over(
        Window.partitionBy(flow_key).orderBy("step_no")
    )
    return (
        counts.withColumn("base_count", base_count)
        .filter(col("step_no") > 0)
        .select(
            flow_key,
            "step_no",
            concat_ws("_", "from_page", "page_id").alias("page_slice"),
            "slice_count",
            "base_count",
            rounded_ratio(col("slice_count"), col("base_count")).alias("convert_rate"),
        )
    )


def format_conversion_rates(rates: DataFrame) -> DataFrame:
    """Format each task's rates as one string in step order, such as `1_2=0.88|2_3=1.5`."""
    label = concat_ws("=", "page_slice", format_rate(col("convert_rate"))).alias(
        "label"
    )
    sorted_steps = sort_array(collect_list(struct("step_no", label)))
    return rates.groupBy("task_id").agg(
        array_join(sorted_steps["label"], "|").alias("convert_rate")
    )
