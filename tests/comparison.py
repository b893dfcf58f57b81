"""Helpers for comparing report output with its reference SQL."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def to_normalized_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples, with UTC timestamps and floats rounded to ten significant digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def assert_rows(actual: pa.Table | DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_counts = Counter(to_normalized_rows(actual))
    expected_counts = Counter(expected)
    surplus = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not surplus and not missing, (
        f"{len(surplus)} surplus rows, such as {surplus[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(actual: pa.Table | DataFrame, query: str, data_dir: str) -> None:
    """Assert that the column names, column types and rows match the result of `query`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(query, data_dir)

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_rows(actual, to_normalized_rows(expected))
