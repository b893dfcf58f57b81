"""DuckDB reference queries that define the expected output of each exact corpus report."""

from collections.abc import Callable
from importlib.resources import files


def get_corpus_reference_sql(report: Callable) -> str | None:
    """Return the reference SQL for a corpus report, or None if it has no SQL equivalent."""
    sql_file = files(__package__) / "sql" / f"{report.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
