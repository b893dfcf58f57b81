"""The command line: list and run reports, run stored tasks, and start streaming jobs."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import Report, reports
from footfall.database import Database, DatabaseError
from footfall.plans.jobs import JOBS
from footfall.plans.overview import publish_overview
from footfall.plans.publishing import publish_city_clicks, publish_task_results
from footfall.plans.task_queue import TaskQueue
from footfall.runtime import build_session
from footfall.sinks.partitions import write_new_table
from footfall.sources.actions import DateRange
from footfall.sources.loads import LoadChanged
from footfall.sources.streams import folder_stream, kafka_messages
from footfall.sources.tables import (
    SCHEMAS,
    SchemaMismatch,
    Warehouse,
    read_catalog_table,
)
from footfall.sources.tasks import TaskError, find_task
from footfall.streaming.replay import MESSAGES
from footfall.streaming.wiring import STREAM_JOBS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, report in reports().items():
            print(f"{name:30}{inspect.getdoc(report).splitlines()[0]}")
            for parameter, default in _get_report_parameters(report).items():
                print(f"{'':32}{parameter} (default: {default})")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session(f"footfall {arguments.command}", arguments.local_cores)
    try:
        arguments.run(spark, arguments)
    except (
        TaskError,
        SchemaMismatch,
        LoadChanged,
        DatabaseError,
        argparse.ArgumentError,
    ) as error:
        print(f"footfall: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine, on so many cores"
        )
        for source in ("database", "catalog"):
            subparser.add_argument(
                f"--from-{source}",
                nargs="+",
                default=[],
                type=_table_and_name,
                metavar="TABLE[=NAME]",
                help=f"input tables to take from the {source} instead, with their names there",
            )
        return subparser

    report = add_command("report", _run_report)
    report.add_argument("name", choices=reports(), metavar="NAME")
    report.add_argument(
        "--output", help="folder for the tables that the report maintains"
    )
    report.add_argument(
        "--save-as", help="new Parquet table for the result, instead of a preview"
    )
    report.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="parameters of the report, as `list` shows them; separate list items by commas",
    )

    task = add_command("task", _run_task)
    task.add_argument("task_id", type=int)
    task.add_argument(
        "--output", required=True, help="folder of the shared result tables"
    )
    task.add_argument(
        "--publish", action="store_true", help="copy the results to the database"
    )

    queue = add_command("queue", _run_queue)
    queue.add_argument(
        "--output", required=True, help="folder of the shared result tables"
    )

    add_command("publish-clicks", _publish_clicks)

    overview = subparsers.add_parser("overview", help=_publish_overview.__doc__)
    overview.set_defaults(run=_publish_overview)
    overview.add_argument("result", help="name of the table to write")
    overview.add_argument(
        "--actions", default="user_visit_action", help="name of the action log"
    )
    overview.add_argument("--users", default="user_info", help="name of the user table")
    overview.add_argument(
        "--products", default="product_info", help="name of the catalogue"
    )
    overview.add_argument("--start", help="first date to cover")
    overview.add_argument("--end", help="last date to cover")
    overview.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--output", required=True, help="folder for tables and saved progress"
    )
    source_group = stream.add_mutually_exclusive_group()
    source_group.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="ad-click topic"
    )
    source_group.add_argument(
        "--messages", help="folder in which files of ad-click messages appear"
    )
    stream.add_argument("--actions", help="folder in which files of actions appear")
    stream.add_argument(
        "--batch-size", type=int, help="most messages, or files, in one batch"
    )
    stream.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    stream.add_argument(
        "--save-as", help="with --once: new Parquet table for the job's result"
    )
    return parser


def _table_and_name(text: str) -> tuple[str, str]:
    table, _, source_name = text.partition("=")
    if table not in SCHEMAS:
        raise argparse.ArgumentTypeError(f"{table} is none of {', '.join(SCHEMAS)}")
    return table, source_name or table


def _create_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    tables = {
        table: read_catalog_table(spark, source_name)
        for table, source_name in arguments.from_catalog
    }
    for table, source_name in arguments.from_database:
        partition_column = re.search(r"(\w+) bigint", SCHEMAS[table])[1]
        tables[table] = Database.from_settings(spark).read(
            source_name, split_by=partition_column
        )
    return Warehouse(spark, arguments.data, **tables)


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one report."""
    report = reports()[arguments.name]
    params = dict(_parse_setting(report, setting) for setting in arguments.set)
    if "output_dir" in inspect.signature(report).parameters:
        params["output_dir"] = arguments.output
    result_df = report(spark, _create_warehouse(spark, arguments), **params)
    _write_or_show(result_df, arguments.save_as)


def _get_report_parameters(report: Report) -> dict[str, object]:
    """Return a report's configurable parameters and their defaults, excluding `output_dir`."""
    optional_params = list(inspect.signature(report).parameters.values())[2:]
    return {p.name: p.default for p in optional_params if p.name != "output_dir"}


def _parse_setting(report: Report, setting: str) -> tuple[str, object]:
    """Parse `NAME=VALUE` into a string, string list or non-negative integer report parameter."""
    name, _, raw_value = setting.partition("=")
    defaults = _get_report_parameters(report)
    if name not in defaults:
        raise argparse.ArgumentError(None, f"{report.__name__} has no parameter {name}")
    if isinstance(defaults[name], str):
        return name, raw_value
    if isinstance(defaults[name], tuple):
        return name, raw_value.split(",")
    if not raw_value.isdecimal():
        raise argparse.ArgumentError(None, f"{name} must be a whole number")
    return name, int(raw_value)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        write_new_table(df, path)
    else:
        df.show(truncate=40)


def _run_task(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the stored session, page or product task with this id."""
    warehouse = _create_warehouse(spark, arguments)
    database = Database.from_settings(spark) if arguments.publish else None
    task = find_task(warehouse.tasks, arguments.task_id)
    results = JOBS[task.task_type](warehouse, [task], arguments.output)
    if database:
        publish_task_results(task, results, database)
    for table, df in results.items():
        print(f"{table}: {df.count()} rows")


def _run_queue(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run every stored task that has no outcome yet."""
    queue = TaskQueue(_create_warehouse(spark, arguments), arguments.output)
    queue.run()
    for entry in queue.ledger().orderBy("task_id").toLocalIterator():
        print(f"task {entry.task_id}: {entry.outcome}", entry.reason or "")


def _publish_clicks(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the clicks per city and product to the database."""
    publish_city_clicks(
        _create_warehouse(spark, arguments).actions, Database.from_settings(spark)
    )


def _publish_overview(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the daily traffic overview of catalog tables as a catalog table."""
    table_names = (
        arguments.result,
        arguments.actions,
        arguments.users,
        arguments.products,
    )
    publish_overview(
        spark, *table_names, DateRange(arguments.start, arguments.end)
    ).show()


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job from the earliest input, or from where it stopped."""
    job_spec = STREAM_JOBS[arguments.job]
    streams = [_open_stream(spark, table, arguments) for table in job_spec.inputs]
    job = job_spec.make(_create_warehouse(spark, arguments), arguments.output)
    if arguments.once:
        job.catch_up(*streams)
        _write_or_show(job.result(), arguments.save_as)
    else:
        job.start(*streams).awaitTermination()


def _open_stream(
    spark: SparkSession, table: str, arguments: argparse.Namespace
) -> DataFrame:
    if table == MESSAGES and arguments.kafka:
        return kafka_messages(spark, *arguments.kafka, arguments.batch_size)
    input_dir = arguments.messages if table == MESSAGES else arguments.actions
    if not input_dir:
        required_option = "--kafka or --messages" if table == MESSAGES else "--actions"
        raise argparse.ArgumentError(
            None, f"the job {arguments.job} needs {required_option}"
        )
    return folder_stream(spark, input_dir, table, arguments.batch_size)
