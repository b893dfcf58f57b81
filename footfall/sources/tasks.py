"""Stored tasks: analysts' report requests and their JSON parameters."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    get,
    isnull,
    lit,
    map_values,
    try_element_at,
    when,
)

from footfall.functions.text import id_list, parse_json_object, null_if_empty
from footfall.runtime import create_literal_table
from footfall.sources.actions import DateRange

TASK_TYPES = ("session", "page", "product")

# Maps each parameter column to its key in the task JSON.
PARAMETER_KEYS = {
    "start_date": "startDate",
    "end_date": "endDate",
    "start_age": "startAge",
    "end_age": "endAge",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "category_ids": "categoryIds",
    "target_page_flow": "targetPageFlow",
}
_AGE_PARAMETERS = ("start_age", "end_age")


class TaskError(ValueError):
    """The requested task does not exist or cannot be run."""


@dataclass(frozen=True)
class Task:
    """Parsed task parameters. `None` means unset; `problem` holds the validation error, if any."""

    task_id: int
    task_type: str | None
    problem: str | None = None
    dates: DateRange = DateRange()
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sexes: tuple[str, ...] | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    page_flow: tuple[int, ...] = ()


def parse_parameters(tasks: DataFrame) -> DataFrame:
    """Parse each task's JSON into parameter columns, with any validation error in `problem`.

    Each parameter is the first element of its key's array. A missing key, empty array, null or
    empty string leaves it unset. All parameters of an invalid task are null.
    """
    document = col("document")
    raw_parameters = {
        name: null_if_empty(get(try_element_at(document, lit(key)), 0))
        for name, key in PARAMETER_KEYS.items()
    }
    validated_df = (
        tasks.withColumn("document", parse_json_object("task_param", "array<string>"))
        .withColumns(raw_parameters)
        .withColumn("problem", _validation_error())
    )
    is_valid = col("problem").isNull()
    parameters = [
        when(is_valid, col(name))
        .cast("int" if name in _AGE_PARAMETERS else "string")
        .alias(name)
        for name in PARAMETER_KEYS
    ]
    return validated_df.select(
        "task_id", "task_type", is_valid.alias("is_valid"), *parameters, "problem"
    )


def _validation_error() -> Column:
    task_type = col("task_type")
    document = col("document")
    has_invalid_age = reduce(
        or_, [~col(age).rlike(r"\A[0-9]{1,9}\z") for age in _AGE_PARAMETERS]
    )
    flow_length = array_size(id_list(coalesce("target_page_flow", lit(""))))
    return (
        when(task_type.isNull() | ~task_type.isin(*TASK_TYPES), "unknown task type")
        .when(
            document.isNull() | exists(map_values(document), isnull),
            "parameters are not a JSON object of arrays",
        )
        .when(has_invalid_age, "an age is not a whole number")
        .when(
            (task_type == "page") & (flow_length < 2),
            "the page flow has under two pages",
        )
    )


def read_tasks(tasks: DataFrame) -> list[Task]:
    """Parse the tasks and collect them to the driver, sorted by ID.

    Tasks are created manually, one per report, so the table does not grow with log volume.
    Collecting them lets their date ranges be pushed down as literal filters.
    """
    parsed_df = parse_parameters(tasks).withColumns(
        {name: id_list(col(name)) for name in ("category_ids", "target_page_flow")}
    )
    return sorted(map(_row_to_task, parsed_df.collect()), key=lambda task: task.task_id)


def _row_to_task(row: Row) -> Task:
    def split_csv(text: str | None) -> tuple[str, ...] | None:
        return None if text is None else tuple(text.split(","))

    return Task(
        task_id=row.task_id,
        task_type=row.task_type,
        problem=row.problem,
        dates=DateRange(row.start_date, row.end_date),
        start_age=row.start_age,
        end_age=row.end_age,
        professionals=split_csv(row.professionals),
        cities=split_csv(row.cities),
        sexes=split_csv(row.sex),
        keywords=split_csv(row.keywords),
        category_ids=None if row.category_ids is None else tuple(row.category_ids),
        page_flow=tuple(row.target_page_flow or ()),
    )


def get_valid_tasks(tasks: DataFrame, task_type: str) -> list[Task]:
    """Return the valid tasks of `task_type`, sorted by ID."""
    matching_tasks = read_tasks(tasks.filter(col("task_type") == task_type))
    return [task for task in matching_tasks if task.problem is None]


def find_task(tasks: DataFrame, task_id: int, task_type: str | None = None) -> Task:
    """Look up a task by ID; raise `TaskError` unless it is valid and of `task_type`, if given."""
    matching_tasks = read_tasks(tasks.filter(col("task_id") == task_id))
    if not matching_tasks:
        raise TaskError(f"there is no task {task_id}")
    task = matching_tasks[0]
    if task.problem:
        raise TaskError(f"task {task_id} is not valid: {task.problem}")
    if task_type not in (None, task.task_type):
        raise TaskError(
            f"task {task_id} is a {task.task_type} task, not a {task_type} task"
        )
    return task


def create_task_id_table(spark: SparkSession, tasks: Sequence[Task]) -> DataFrame:
    """Create a DataFrame of task IDs so reports can include tasks with no matching rows."""
    return create_literal_table(
        spark, [{"task_id": task.task_id} for task in tasks], "task_id bigint"
    )


def filter_by_task_dates(actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Keep actions within any task's date range and add a `date_zone` column.

    A zone is the interval between two consecutive task date boundaries. Jobs aggregate by zone
    before calling `per_task` with the same tasks, so all tasks share one scan and one shuffle.
    """
    date_col = col("action_date")
    boundary_checks = [
        date_col > date if is_end else date_col >= date
        for date, is_end in _get_zone_boundaries(tasks)
    ]
    zone = sum((check.cast("int") for check in boundary_checks), lit(0))
    in_any_range = reduce(
        or_, [task.dates.contains(date_col) for task in tasks], lit(False)
    )
    return actions.filter(in_any_range).withColumn("date_zone", zone)


def per_task(rows: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Emit each row once per task whose date range covers its `date_zone`, adding `task_id`."""
    return explode_by_task(rows, tasks, partial(holds_zone, tasks))


def holds_zone(tasks: Sequence[Task], task: Task) -> Column:
    """Check whether the date range of `task` covers the row's `date_zone`, derived from `tasks`."""
    boundaries = _get_zone_boundaries(tasks)
    zone = col("date_zone")
    in_range = lit(True)
    if task.dates.start is not None:
        in_range &= zone > boundaries.index((task.dates.start, False))
    if task.dates.end is not None:
        in_range &= zone <= boundaries.index((task.dates.end, True))
    return in_range


def _get_zone_boundaries(tasks: Sequence[Task]) -> list[tuple[str, bool]]:
    """Return the tasks' distinct date boundaries as sorted `(date, is_end)` pairs."""
    bounds = {
        bound for t in tasks for bound in ((t.dates.start, False), (t.dates.end, True))
    }
    return sorted(bound for bound in bounds if bound[0] is not None)


def explode_by_task(
    rows: DataFrame, tasks: Sequence[Task], condition: Callable[[Task], Column]
) -> DataFrame:
    """Emit each row once per task whose `condition` it satisfies, adding `task_id`."""
    ids = array(*[when(condition(task), task.task_id) for task in tasks]).cast(
        "array<bigint>"
    )
    return rows.withColumn("task_id", explode(ids)).filter(col("task_id").isNotNull())


def build_task_condition(
    tasks: Sequence[Task], condition: Callable[[Task], Column]
) -> Column:
    """Build a non-null predicate that evaluates `condition` for the task in the row's `task_id`."""
    cases = [when(col("task_id") == task.task_id, condition(task)) for task in tasks]
    return coalesce(*cases, lit(False))
