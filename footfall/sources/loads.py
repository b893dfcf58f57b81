"""Helpers for splitting a stored log into incremental loads."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame

from footfall.sinks.folder import Folder


class LoadChanged(ValueError):
    """An already ingested load has changed, and rerunning it would ignore the changes."""


def split_into_loads(
    df: DataFrame, split_col: Column, boundaries: Sequence[Column | str | int]
) -> list[DataFrame]:
    """Split `df` into consecutive ranges of `split_col` at the ascending `boundaries`.

    Each boundary is the inclusive lower bound of the next load. Nulls go into the last load.
    """
    if not boundaries:
        return [df]
    middle_ranges = [
        (split_col >= lower) & (split_col < upper)
        for lower, upper in pairwise(boundaries)
    ]
    last_range = (split_col >= boundaries[-1]) | split_col.isNull()
    return [
        df.filter(in_range)
        for in_range in (split_col < boundaries[0], *middle_ranges, last_range)
    ]


def enumerate_loads(
    loads: Sequence[DataFrame], table_path: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield `loads` numbered from 1, recording their row counts; raise if a count has changed."""
    metadata = Folder(loads[0].sparkSession, f"{table_path}/_loads")
    for load_id, df in enumerate(loads, 1):
        filename, row_count = f"{load_id}.txt", df.count()
        if not metadata.exists(filename):
            metadata.create_text(filename, str(row_count))
        elif (previous_count := int(metadata.read_text(filename))) != row_count:
            raise LoadChanged(
                f"load {load_id} of {table_path} had {previous_count} rows and now has {row_count}; "
                "add a boundary that makes the new rows a further load, or use a new folder"
            )
        yield load_id, df
