"""Near-duplicate document detection and removal."""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    min_by,
    struct,
    to_json,
)

from footfall.llm.corpus import document_id, exclude_documents
from footfall.llm.jaccard.answers import link_summary, linked_pairs
from footfall.llm.jaccard.index import find_candidate_pairs
from footfall.llm.jaccard.packs import index_entries, pack_sets, read_packs
from footfall.llm.jaccard.sets import build_ordered_shingle_sets
from footfall.llm.words import SHINGLE_WORDS
from footfall.operators.components import connected_components
from footfall.operators.joins import join_lookup, shuffle_partitions
from footfall.runtime import fallback_settings, materialize

MIN_SIMILARITY = 0.75
RESULT_BATCH_SIZE = 1 << 18

# Once the sets are checkpointed, Spark can delete the shuffle files for the texts and counts.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class JaccardJoin:
    """A self-join of documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    n-grams of `shingle_size` words, compared by 64-bit hash; a shorter text is a single shingle.
    Texts are never truncated.

    A null or blank text has an empty set and matches nothing. Rows without a `doc_id` are ignored.
    Duplicate rows count as copies of each other. Empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = MIN_SIMILARITY,
        shingle_size: int = SHINGLE_WORDS,
    ):
        if not 0.01 <= threshold <= 1 or shingle_size < 1:
            raise ValueError(
                "threshold must be from 0.01 to 1, and shingle_words at least 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        with fallback_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            self._documents = materialize(
                build_ordered_shingle_sets(documents, self._threshold, shingle_size)
            )
        self._linkable = self._documents.dropna(subset="digest")
        self._sets = self._linkable.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            *[
                first(name, ignorenulls=True).alias(name)
                for name in ("size", "family", "tokens")
            ],
        )
        self._packs = materialize(pack_sets(self._sets, self._threshold))
        # Id pairs are small but expensive to verify, so partitions must not be coalesced by size.
        candidates = find_candidate_pairs(index_entries(self._packs))
        num_partitions = shuffle_partitions(documents.sparkSession)
        self._candidates = materialize(
            candidates.repartition(num_partitions, *candidates.columns)
        )

    def groups(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

        `component_id` is the lowest id in the connected component, and `n_links` counts the directly
        matching documents. Matches are aggregated map-side, without emitting individual pairs.
        """
        summaries = materialize(
            self._answers(link_summary, ["set_id", "partners", "least"])
        )
        components = connected_components(summaries.select("set_id", "least")).toDF(
            "set_id", "root"
        )
        matched_sets = (
            summaries.groupBy("set_id")
            .agg(F.sum("partners").alias("n_links"))
            .join(components, "set_id", "left")
            .join(self._sets.select("digest", "set_id"), "set_id")
        )
        return self._documents_with(materialize(matched_sets)).select(
            "doc_id",
            col("size").cast("long").alias("n_shingles"),
            coalesce("root", "set_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return matching representative pairs: `left_id` <= `right_id`, `overlap` and `union`.

        A match applies to all `members` of both representatives, and a representative is paired with
        itself if its members match each other. This emits every pair, so prefer `groups` when
        thousands of documents may be near-duplicates of each other.
        """
        return self._answers(linked_pairs, ["left_id", "right_id", "overlap", "union"])

    def members(self) -> DataFrame:
        """Map each `doc_id` to the `representative_id` used for it in `pairs`."""
        documents = self._documents_with(
            materialize(self._sets.select("digest", "set_id"))
        )
        return documents.select(
            "doc_id", coalesce("set_id", "doc_id").alias("representative_id")
        )

    def _documents_with(self, digest_lookup: DataFrame) -> DataFrame:
        """Left-join all documents to `digest_lookup`; most have a null digest and bypass the join."""
        columns = ["doc_id", "size", "digest"]
        without_digest = self._documents.filter(col("digest").isNull()).select(columns)
        with_digest = self._linkable.select(columns)
        joined = join_lookup(
            with_digest, digest_lookup, "digest", "left", spread_by="doc_id"
        )
        return joined.unionByName(without_digest, allowMissingColumns=True)

    def _answers(
        self, compare_fn: Callable[..., tuple], column_names: Sequence[str]
    ) -> DataFrame:
        """Apply `compare_fn` to each pack with itself and to each candidate pair, and union the rows."""
        threshold = self._threshold
        schema = ", ".join(f"`{name}` bigint" for name in column_names)

        def compare_packs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pairs = (
                pair
                for batch in batches
                for pair in zip(*map(read_packs, batch.columns))
            )
            return _to_record_batches(
                (compare_fn(pair[0], pair[-1], threshold) for pair in pairs),
                column_names,
            )

        packs, pairs = self._packs.select("pack_id", "pack"), self._candidates
        candidate_ids = pairs.select(
            explode(array("left_id", "right_id")).alias("pack_id")
        ).distinct()
        candidate_packs = materialize(
            join_lookup(packs, candidate_ids, "pack_id", "semi")
        )
        pairs = join_lookup(
            pairs,
            candidate_packs.toDF("left_id", "left"),
            "left_id",
            spread_by="right_id",
        )
        pairs = join_lookup(
            pairs,
            candidate_packs.toDF("right_id", "right"),
            "right_id",
            spread_by="left_id",
        )
        intra_pack_results = packs.select("pack").mapInArrow(compare_packs, schema)
        return intra_pack_results.union(
            pairs.select("left", "right").mapInArrow(compare_packs, schema)
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = MIN_SIMILARITY,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each connected component of matches.

    All columns are preserved. Blank texts and rows without an id are always kept. If several
    matched rows share the lowest id, only one is kept.
    """
    matched = (
        JaccardJoin(documents, threshold, shingle_size).groups().filter("n_links > 0")
    )
    duplicate_ids = matched.groupBy("doc_id").agg(
        (F.min("component_id") == col("doc_id")).alias("is_lowest"),
        (count("*") > 1).alias("is_repeated"),
    )
    duplicate_ids = materialize(duplicate_ids.filter("is_repeated or not is_lowest"))
    retained_rows = exclude_documents(documents, duplicate_ids)
    repeated_ids = duplicate_ids.filter("is_lowest")
    if repeated_ids.isEmpty():
        return retained_rows
    rows = documents.select(document_id(), struct("*").alias("row"))
    rows = join_lookup(rows, repeated_ids, "doc_id", "semi")
    deduplicated_rows = rows.groupBy("doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return retained_rows.union(deduplicated_rows.select("row.*"))


def _to_record_batches(
    chunks: Iterator[tuple], column_names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Concatenate small chunks of integer columns into record batches of bounded size."""
    buffer = [np.empty((len(column_names), 0), dtype=np.int64)]
    num_rows = 0
    for chunk in chunks:
        buffer.append(np.array(chunk, dtype=np.int64))
        num_rows += len(chunk[0]) + 1
        if num_rows > RESULT_BATCH_SIZE:
            yield pa.record_batch(list(np.hstack(buffer)), column_names)
            buffer, num_rows = buffer[:1], 0
    yield pa.record_batch(list(np.hstack(buffer)), column_names)
