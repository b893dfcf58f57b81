"""Mix sources to target weights using only DataFrame functions, without sorting documents.

Each document gets a deterministic pseudo-random position from the hash of its id. A source is
repeated for a number of full epochs, plus a partial epoch up to a threshold position. The threshold
comes from a histogram of sizes by position, in which only the boundary bucket is refined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from footfall.llm.corpus import document_id
from footfall.operators.joins import join_lookup
from footfall.operators.ranking import add_row_numbers
from footfall.runtime import materialize

POSITION_BITS = 60
BUCKET_BITS = 12


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    count = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(count, lit(0)).cast("long")


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code-point order with null last."""
    sources = materialize(documents.select("source").distinct()).withColumn(
        "all", lit(0)
    )
    numbered = add_row_numbers(sources, ["all"], [asc_nulls_last("source")], "number")
    index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, weights))), index).alias("weight")
    )


class SourceMix:
    """Samples `documents` (`doc_id`, `source`, `text`) by `weights` (`source`, `weight`).

    A mix targets `budget` times the corpus size, allocated to sources by weight. Each source is
    capped at `max_epochs` times its size, and the excess is redistributed until none exceeds its
    cap. Documents are sampled whole, so a source meets its target within half a document. Sizes are
    computed once from `size` (default: word count) and reused across budgets. Mixes are nested: a
    larger budget includes everything a smaller one does. They depend only on the rows and `seed`.

    Null is treated as a regular source. A source without a positive weight contributes nothing, and
    multiple weights for a source are summed. A null or blank text has size 0. Within a source, rows
    with the same id, or a null id, are sampled as a unit. An empty input produces an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        max_epochs: int = 2,
        size: Column | None = None,
        seed: int = 0,
    ):
        if max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")
        self._documents = documents
        self._max_epochs = max_epochs
        position = shiftrightunsigned(
            xxhash64(document_id(), lit(seed)), 64 - POSITION_BITS
        )
        self._placed = [_source_join_key(), position.alias("position")]
        size = greatest((word_count() if size is None else size).cast("long"), lit(0))
        self._sizes = materialize(
            documents.select(document_id(), *self._placed, size.alias("size"))
        )
        source_sizes = self._sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        weight = F.sum("weight").alias("weight")
        weights = weights.filter("weight > 0").groupBy(_source_join_key()).agg(weight)
        self._sources = materialize(
            source_sizes.join(weights, "origin", "left").fillna(0, "weight")
        )

    def plan(self, budget: float) -> DataFrame:
        """Return the sampling plan for `budget`, with one row per input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source`.
        """
        planned = join_lookup(
            self._sizes, self._thresholds(budget), "origin", spread_by="doc_id"
        )
        return planned.withColumn("copies", _copy_count()).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "copies",
            "origin.source",
        )

    def take(self, budget: float, epoch_column: str = "epoch") -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy.

        `epoch_column` numbers a document's copies from 0; it replaces any column of that name.
        """
        rows = self._documents.select(*self._placed, struct("*").alias("row"))
        planned = join_lookup(
            rows, self._thresholds(budget), "origin", spread_by="position"
        )
        epochs = explode(sequence(lit(0), _copy_count() - 1))
        replicated = planned.filter(_copy_count() > 0).select(
            "row", epochs.alias("epoch")
        )
        row_with_epoch = col("row").withField(f"`{epoch_column}`", col("epoch"))
        return replicated.select(row_with_epoch.alias("row")).select("row.*")

    def _targets(self, budget: float) -> DataFrame:
        """Compute each source's `target`. Each iteration is one aggregation that caps more sources."""
        if budget < 0:
            raise ValueError("budget must not be negative")
        cap = (col("source_size") * self._max_epochs).cast("double")
        size_per_weight, prev_uncapped_count = 0.0, None
        while True:
            is_uncapped = col("weight") * size_per_weight < cap
            total_size, capped_size, uncapped_weight, uncapped_count = (
                self._sources.agg(
                    F.sum("source_size"),
                    F.sum(when(~is_uncapped, cap).otherwise(0)),
                    F.sum(when(is_uncapped, col("weight"))),
                    count_if(is_uncapped),
                ).first()
            )
            if not uncapped_weight or uncapped_count == prev_uncapped_count:
                target = least(cap, col("weight") * size_per_weight)
                return self._sources.select(
                    "origin", "source_size", target.alias("target")
                )
            size_per_weight = max(
                size_per_weight,
                (budget * total_size - capped_size) / float(uncapped_weight),
            )
            prev_uncapped_count = uncapped_count

    def _thresholds(self, budget: float) -> DataFrame:
        """Compute each source's full `epochs` and the position `threshold` for one extra copy."""
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
            "int"
        )
        targets = self._targets(budget).withColumn("epochs", epochs)
        remainder = col("target") - col("epochs") * col("source_size")
        boundaries = targets.select(
            "origin", lit(0).alias("bucket"), remainder.alias("wanted")
        )
        boundaries = boundaries.filter("wanted > 0")
        candidates = self._sizes.filter("size > 0")

        thresholds = None
        for shift in range(POSITION_BITS, 0, -BUCKET_BITS):
            candidates = candidates.select("origin", "position", "size", _bucket(shift))
            candidates = join_lookup(
                candidates, boundaries, ["origin", "bucket"], spread_by="position"
            )
            if shift < POSITION_BITS:
                candidates = materialize(candidates)
            buckets = materialize(
                _find_boundary_buckets(candidates, shift - BUCKET_BITS)
            )
            has_single_position = col("lowest") == col("highest")
            round_up = (2 * col("wanted") >= col("size")).cast("long")
            threshold = (col("lowest") + round_up).alias("threshold")
            resolved = buckets.filter(has_single_position).select("origin", threshold)
            thresholds = resolved if thresholds is None else thresholds.union(resolved)
            boundaries = buckets.filter(~has_single_position).select(
                "origin", "bucket", "wanted"
            )
            if boundaries.isEmpty():
                break
        return materialize(
            targets.join(thresholds, "origin", "left").fillna(0, "threshold")
        )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source")).alias("origin")


def _bucket(shift: int) -> Column:
    return shiftright("position", shift).alias("bucket")


def _copy_count() -> Column:
    return col("epochs") + (col("position") < col("threshold")).cast("int")


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Find the bucket in which each source's cumulative size reaches `wanted`.

    In the result, `wanted` is the size still needed from that bucket. The running sum covers at
    most 2 ** `BUCKET_BITS` rows per source, regardless of the source's size.
    """
    histogram = candidates.groupBy("origin", "wanted", _bucket(shift)).agg(
        F.sum("size").alias("size"),
        F.min("position").alias("lowest"),
        F.max("position").alias("highest"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy("bucket")
    ) - col("size")
    remaining = histogram.withColumn("wanted", col("wanted") - preceding_size)
    return remaining.filter((col("wanted") > 0) & (col("wanted") <= col("size")))
