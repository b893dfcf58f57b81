"""Report registry and the reference SQL that defines each exact report's expected output."""

import importlib
import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

Report = Callable[..., DataFrame]

REPORT_DOMAINS = (
    "plans",
    "sessions",
    "categories",
    "pages",
    "products",
    "users",
    "quality",
    "ads",
    "streaming",
    "models",
)


def reports() -> dict[str, Report]:
    """Return the `reports` modules' public functions by name. Each takes `(spark, data_dir)`."""
    modules = [
        importlib.import_module(f"footfall.{domain}.reports")
        for domain in REPORT_DOMAINS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(report: Report) -> str | None:
    """Return the report's equivalent DuckDB query over the input tables, or None if it has none.

    These queries are written for clarity and not for scale. The tests compare each report with its
    query, and analysts can read them as definitions.
    """
    package = report.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{report.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Prefix `query` with the CTEs shared by all reference queries."""
    ctes = (files("footfall.sources") / "sql" / "shared_terms.sql").read_text("utf-8")
    return f"{ctes}\nSELECT * FROM (\n{query}\n)"
