"""Ranking and row numbering for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from footfall.runtime import materialize


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based rank in `rank_col`.

    Because the limit is a literal, Spark keeps only `n` rows per group in each input
    partition before the shuffle.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted by `order_by`, which must have no ties.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned by
    `(keys, order_by)`, so a large group spans many partitions. Row numbers in each partition are
    then offset by the group's row count in the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned).withColumn("_group", struct(*keys))

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .count()
        .select(
            "_group", "_range", F.sum("count").over(preceding_window).alias("_offset")
        )
        .filter(col("_offset").isNotNull())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    # Safe to broadcast: only the first group in each partition can have an offset.
    return (
        partitioned.join(broadcast(offsets), ["_group", "_range"], "left")
        .withColumn(output_col, local_row_number + coalesce("_offset", lit(0)))
        .select(*df.columns, output_col)
    )
