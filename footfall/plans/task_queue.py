"""Run all stored tasks, recording outcomes in a ledger so that an interrupted run can resume."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.plans.jobs import JOBS, MAIN_TABLES
from footfall.runtime import create_literal_table, run_concurrently
from footfall.sinks.partitions import read_feed, list_partitions, write_task_rows
from footfall.sources.tables import Warehouse
from footfall.sources.tasks import Task, read_tasks

# Each task adds predicates to its job's query plan, so a large backlog is run in batches.
TASKS_PER_JOB = 24
LEDGER_SCHEMA = "task_id bigint, task_type string, outcome string, reason string"


class TaskQueue:
    """A resumable queue of a warehouse's stored tasks, with result tables under `output_folder`.

    A task is recorded in the `task_outcome` ledger only after all its tables are written. An
    interrupted task is therefore rerun, and its partial output is overwritten.
    """

    def __init__(self, warehouse: Warehouse, output_folder: str):
        self._shop = warehouse
        self._spark = warehouse.spark
        self._folder = output_folder
        self._ledger_path = f"{output_folder}/task_outcome"

    def pending(self) -> list[Task]:
        """Return the tasks with no recorded outcome, in ascending id order."""
        processed_ids = list_partitions(self._spark, self._ledger_path, "task_id")
        return [
            task
            for task in read_tasks(self._shop.tasks)
            if str(task.task_id) not in processed_ids
        ]

    def run(self, max_tasks: int | None = None) -> list[Task]:
        """Reject invalid pending tasks and run the valid ones, up to `max_tasks` if given.

        Tasks of the same type are batched into shared jobs. A failed job does not stop the others;
        its error is raised once they have finished. Returns the tasks that were run.
        """
        pending = self.pending()
        self._record([task for task in pending if task.problem], "rejected")
        tasks_to_run = [task for task in pending if not task.problem][:max_tasks]
        tasks_by_type = [
            [task for task in tasks_to_run if task.task_type == task_type]
            for task_type in JOBS
        ]
        run_concurrently(
            self._spark,
            *[partial(self._run_job, tasks) for tasks in tasks_by_type if tasks],
        )
        return tasks_to_run

    def _run_job(self, tasks: Sequence[Task]) -> None:
        for batch in batched(tasks, TASKS_PER_JOB):
            JOBS[batch[0].task_type](self._shop, batch, self._folder)
            self._record(batch, "done")

    def _record(self, tasks: Sequence[Task], outcome: str) -> None:
        entries = [
            dict(
                task_id=t.task_id,
                task_type=t.task_type,
                outcome=outcome,
                reason=t.problem,
            )
            for t in tasks
        ]
        if entries:
            entries_df = create_literal_table(self._spark, entries, LEDGER_SCHEMA)
            write_task_rows(
                entries_df, self._ledger_path, [task.task_id for task in tasks]
            )

    def ledger(self) -> DataFrame:
        """Return each processed task's outcome and its rejection reason, if any."""
        return read_feed(self._spark, self._ledger_path, LEDGER_SCHEMA)

    def summary(self) -> DataFrame:
        """Return each processed task's outcome with its main table's row count and click total."""
        result_tables = [
            read_feed(
                self._spark,
                f"{self._folder}/{table}",
                "task_id bigint, click_count bigint",
            )
            for table in MAIN_TABLES.values()
        ]
        task_totals = (
            reduce(DataFrame.union, result_tables)
            .groupBy("task_id")
            .agg(
                count("*").alias("result_rows"),
                F.sum("click_count").alias("click_total"),
            )
        )
        return (
            self.ledger()
            .drop("reason")
            .join(task_totals, "task_id", "left")
            .fillna(0, "result_rows")
        )
