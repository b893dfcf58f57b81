"""Skew-resistant time series operators that avoid sorting all rows of a key in one task.

A window partitioned by session sends a bot's entire history to one task. These operators split
each timeline into time buckets of a few minutes, process the buckets in parallel, and then stitch
them together using a few boundary rows per bucket. Callers pre-aggregate rows with the same
timestamp, so bucket size is bounded by duration rather than by traffic volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from footfall.functions.times import MINUTE, floor_to_multiple
from footfall.runtime import shared

TIME_BUCKET_SECONDS = 15 * MINUTE


@dataclass(frozen=True)
class Scopes:
    """Overlapping subsets of rows, each with its own timelines.

    Rows with the same value in the `zone` column, a non-negative integer or null, belong to the
    same scopes. `repeat` replicates a row for each scope of its zone, with the scope in the `name`
    column.
    """

    name: str
    zone: str
    repeat: Callable[[DataFrame], DataFrame]


def _time_bucket_window(keys: Sequence[str]) -> WindowSpec:
    """Partition by key and time bucket. The leading hash lets the sort avoid string comparisons."""
    return Window.partitionBy("_hash", *keys, "_stretch")


def _time_bucket_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys, "_stretch")


def with_lagged_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    weight_col: str,
    depth: int = 1,
    keep: Sequence[str] = (),
    collapse_runs: bool = False,
    busy: Column | None = None,
    scopes: Scopes | None = None,
    wanted: Column | bool = True,
) -> DataFrame:
    """Return `value_col` with its lagged values per key, `previous_1` to `previous_<depth>`.

    `keep` lists additional columns to retain and may include `gap`, the seconds since the previous
    row. Identical output rows may be merged by summing `weight_col`, so callers should aggregate
    the result.

    `order_by` must start with an epoch seconds column and have no ties between different values.
    With `collapse_runs`, consecutive duplicate values are dropped before lags are computed, keeping
    the first row of each run.

    `busy` is an optional predicate on `keys` that identifies hot keys. If given, only those keys
    are bucketed; the others are sorted whole and need no stitching. It never changes the result.

    With `scopes`, lags are computed for each scope. All scopes share one sort: zone changes are
    stitched afterwards, in the same way as bucket boundaries.

    `wanted` is a predicate on the output columns and zone that filters the result. Non-matching
    rows are dropped right after the sort, unless they are needed for stitching.
    """
    if scopes and collapse_runs:
        raise ValueError("runs cannot be collapsed for several scopes at once")
    zone_cols, scope_cols = ([scopes.zone], [scopes.name]) if scopes else ([], [])
    event_time = col(order_by[0])
    position = col("_position")
    is_head = col("_is_head")
    bucket_window = _time_bucket_window(keys).orderBy(*order_by, *zone_cols)
    boundary_window = Window.partitionBy(*keys, *scope_cols).orderBy(
        event_time, position
    )
    lag_cols = [f"previous_{n}" for n in range(1, depth + 1)]
    output_cols = [*keep, *lag_cols, value_col]
    # A bucket's first row may continue an earlier run, which changes the second row's gap.
    num_head_rows = max(depth, 2) if collapse_runs and "gap" in keep else depth

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        lags = {
            name: lag(value_col, n).over(window) for n, name in enumerate(lag_cols, 1)
        }
        return {**lags, "gap": event_time - lag(event_time).over(window)}

    def equals_previous(window: WindowSpec) -> Column:
        return lag(value_col).over(window).eqNullSafe(col(value_col))

    def crosses_zone(offset_fn: Callable[[Column, int], Column]) -> Column:
        zones = [coalesce(name, lit(-1)) for name in zone_cols]
        changes = [
            offset_fn(z, n).over(bucket_window) != z
            for z in zones
            for n in range(1, depth + 1)
        ]
        return reduce(or_, changes, lit(False)).eqNullSafe(True)

    bucket = floor_to_multiple(event_time, TIME_BUCKET_SECONDS)
    bucketed = df.withColumn("_stretch", bucket if busy is None else when(busy, bucket))
    bucketed = bucketed.withColumn("_hash", _time_bucket_hash(keys))
    if collapse_runs:
        bucketed = bucketed.withColumn(
            "_repeats", equals_previous(bucket_window)
        ).filter("NOT _repeats")
    is_bucketed = col("_stretch").isNotNull()
    row_number = F.row_number().over(bucket_window)
    bucketed = bucketed.withColumns(
        {
            "_position": row_number,
            "_is_head": is_bucketed & (row_number <= num_head_rows) | crosses_zone(lag),
            "_is_tail": is_bucketed
            & lead(event_time, depth).over(bucket_window).isNull()
            | crosses_zone(lead),
            **build_lag_columns(bucket_window),
        }
    )

    # Interior rows already have their final lags, so their keys are nulled to let them aggregate.
    # The first rows of a bucket still need lags from the last rows of the preceding buckets.
    is_boundary = is_head | col("_is_tail")
    boundary_keys = [
        when(is_boundary, col(name)).alias(name)
        for name in (*keys, order_by[0], "_position")
        if name not in keep
    ]
    bucketed = bucketed.filter(is_boundary | wanted)
    merged = bucketed.groupBy(*zone_cols, *output_cols, *boundary_keys, is_head).agg(
        F.sum(weight_col).alias(weight_col)
    )
    merged = scopes.repeat(shared(merged)) if scopes else shared(merged)
    boundary_rows = merged.filter(position.isNotNull())
    if collapse_runs:
        continues_run = (position == 1) & equals_previous(boundary_window)
        boundary_rows = boundary_rows.withColumn("_repeats", continues_run).filter(
            "NOT _repeats"
        )
    head_rows = (
        boundary_rows.withColumns(build_lag_columns(boundary_window))
        .filter(is_head)
        .select(*merged.columns)
    )
    return (
        merged.filter(~is_head)
        .union(head_rows)
        .filter(lit(wanted))
        .select(*scope_cols, *output_cols, weight_col)
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the latest same-key `right` row at or before each `left` row's time.

    Ties on `time_col` resolve to the greatest value. The value is null if there is no match.
    """
    bucket = floor_to_multiple(col(time_col), TIME_BUCKET_SECONDS).alias("_stretch")
    right_bucketed = (
        right.groupBy(*keys, time_col)
        .agg(F.max(value_col).alias(value_col))
        .select(*keys, bucket, time_col, struct(time_col, value_col).alias("_mark"))
    )
    left_bucketed = left.select("*", bucket, lit(True).alias("_is_probe"))

    # Seed each bucket with the latest right-side row from the preceding buckets.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        left.select(*keys, bucket)
        .distinct()
        .unionByName(right_bucketed, allowMissingColumns=True)
        .groupBy(*keys, "_stretch")
        .agg(F.max("_mark").alias("_mark"))
        .select(
            *keys,
            "_stretch",
            last("_mark", ignorenulls=True).over(preceding_window).alias("_mark"),
        )
        .filter(col("_mark").isNotNull())
    )
    forward_fill_window = (
        _time_bucket_window(keys)
        .orderBy(asc_nulls_first(time_col), asc_nulls_first("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left_bucketed.unionByName(right_bucketed, allowMissingColumns=True)
        .unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("_hash", _time_bucket_hash(keys))
        .withColumn(
            value_col,
            last("_mark", ignorenulls=True).over(forward_fill_window)[value_col],
        )
        .filter("_is_probe")
        .select(*left.columns, value_col)
    )


def aggregate_activity_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Aggregate rows into spans with `start_second`, `end_second` and `step_length` per `cell`.

    A cell is a time bucket of `max_gap` seconds, so no gap within it can exceed `max_gap`.
    """
    return df.groupBy(
        *keys, floor_to_multiple(col(time_col), max_gap).alias("cell")
    ).agg(
        F.min(time_col).alias("start_second"),
        F.max(time_col).alias("end_second"),
        count("*").alias("step_length"),
    )


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge all spans with the same `keys` into a single covering span."""
    return spans.groupBy(*keys).agg(
        F.min("start_second").alias("start_second"),
        F.max("end_second").alias("end_second"),
        F.sum("step_length").alias("step_length"),
    )


def assign_visit_numbers(
    spans: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Sessionize spans by adding `visit_no`, which increments after a gap over `max_gap` seconds.

    Spans may overlap. The window processes only a few rows per key and hour, even for hot keys.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_second", "end_second")
    max_previous_end = F.max("end_second").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = coalesce(col("start_second") - max_previous_end > max_gap, lit(True))
    return (
        spans.withColumn("_opens", is_new_visit)
        .withColumn("visit_no", count_if("_opens").over(key_window))
        .drop("_opens")
    )
