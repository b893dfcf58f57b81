"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and their stems, so inflected forms share features. In addition to per-term weights,
the model learns pairwise interactions, such as an insult co-occurring with a group's name.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, greatest, lit, log, xxhash64

from footfall.llm.arrays import (
    counts_to_offsets,
    find,
    counts_to_row_indices,
    slice_texts,
    to_list_array,
)
from footfall.llm.corpus import document_id, sanitize_utf8, sample_training_texts
from footfall.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from footfall.llm.words import Words, tokenize_alphanumeric
from footfall.runtime import materialize

TEXTS_PER_LABEL = 10_000
MAX_TERMS = 2048
TOXICITY_THRESHOLD = 0.5

STEM_BYTES = (4, 5, 6, 7)
TERM_BITS = 40
# G-test critical value for a significance level of about 0.005.
MIN_G_STATISTIC = 8.0
# Keep the most frequent terms even if not significant alone, as they may matter in interactions.
COMMON_TERM_PER_TEXTS = 50
MAX_COMMON_TERMS = 128

PRESENCE_VALUE = 0.1
SATURATING_SHARE = 0.02
SMOOTHING_WORDS = 50

_FILTER_MASK = (1 << 18) - 1


class ToxicityModel(NamedTuple):
    """A vocabulary of sorted term hashes and a factorization machine with two features per term."""

    terms: np.ndarray
    machine: FactorizationMachine


def _iter_term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, term hashes) for whole words, then for each stem length."""
    text_indices = counts_to_row_indices(np.diff(words.bounds))
    for word_indices, hashes in [
        (slice(None), words.hashes()),
        *map(words.stems, STEM_BYTES),
    ]:
        yield text_indices[word_indices], (hashes >> 64 - TERM_BITS).view(np.int64)


def extract_term_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Extract presence and saturated term frequency features for each of the `terms` in a text.

    Presence detects a single insult in a long text. Frequency separates repeated from one-off use.
    """
    words = tokenize_alphanumeric(texts)
    pair_keys = []
    prefilter = np.zeros(_FILTER_MASK + 1, dtype=bool)
    prefilter[terms & _FILTER_MASK] = True
    for rows, hashes in _iter_term_hashes(words):
        candidates = np.flatnonzero(prefilter.take(hashes & _FILTER_MASK))
        matched, term_indices = find(terms, hashes[candidates])
        pair_keys.append(rows[candidates[matched]] << 32 | term_indices)
    pair_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    rows, term_indices = np.divmod(pair_keys, 1 << 32)
    term_freqs = counts / (np.diff(words.bounds)[rows] + SMOOTHING_WORDS)
    values = np.full(len(pair_keys), PRESENCE_VALUE), np.tanh(
        term_freqs / SATURATING_SHARE
    )
    return SparseRows(
        np.column_stack([2 * term_indices, 2 * term_indices + 1])
        .ravel()
        .astype(np.int32),
        np.column_stack(values).ravel().astype(np.float32),
        2 * counts_to_offsets(np.bincount(rows, minlength=len(texts))),
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = TEXTS_PER_LABEL,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on up to `texts_per_label` full texts per class (`labels.toxic` of 1 or 0).

    Null labels, duplicate labels and labels with no matching document are ignored. If either class
    is missing or the texts have no words, the model predicts the smoothed toxic rate for every
    text. That rate is below 0.5 when there are no labels.
    """
    targets = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    sample = materialize(sample_training_texts(documents, targets, texts_per_label))
    total, toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    terms = (
        _select_informative_terms(sample, total, toxic, max_terms)
        if 0 < toxic < total
        else []
    )
    terms = np.array(sorted(terms), dtype=np.int64)
    if not len(terms):
        log_odds = np.log([(toxic + 0.5) / (total - toxic + 1)])
        return ToxicityModel(
            terms, FactorizationMachine(log_odds, np.empty(0), np.empty((0, 0)))
        )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                features, values, offsets = extract_term_features(
                    batch["text"][rows], terms
                )
                list_cols = {
                    "features": to_list_array(features, offsets),
                    "values": to_list_array(values, offsets),
                }
                yield pa.record_batch(
                    {"key": batch[0][rows], "label": batch[1][rows], **list_cols}
                )

    examples = sample.select(xxhash64("doc_id", "text"), "label", "text").mapInArrow(
        featurize, "key bigint, label int, features array<int>, values array<float>"
    )
    return ToxicityModel(
        terms, fit_factorization_machine(examples, total, 2 * len(terms))
    )


def _select_informative_terms(
    sample: DataFrame, total: int, toxic: int, max_terms: int
) -> set[int]:
    """Select the terms most associated with the label by G-test, plus the most frequent terms."""
    term_counts = sample.mapInArrow(
        _count_document_frequencies, "term bigint, texts bigint, toxic bigint"
    )
    term_counts = term_counts.groupBy("term").agg(
        *[F.sum(c).alias(c) for c in ("texts", "toxic")]
    )
    term_counts = materialize(term_counts.filter("texts > 1"))

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(lit(count) * log(greatest(lit(count), lit(1))) for count in counts)

    doc_freq = col("texts")
    toxic_freq = col("toxic")
    g_stat = 2 * (
        sum_xlogx(
            toxic_freq,
            doc_freq - toxic_freq,
            toxic - toxic_freq,
            total - toxic - doc_freq + toxic_freq,
            total,
        )
        - sum_xlogx(doc_freq, total - doc_freq, toxic, total - toxic)
    )
    num_frequent = min(total // COMMON_TERM_PER_TEXTS, MAX_COMMON_TERMS)
    significant = term_counts.filter(g_stat >= MIN_G_STATISTIC).orderBy(
        g_stat.desc(), "term"
    )
    frequent = term_counts.orderBy(doc_freq.desc(), "term")
    return {
        row.term
        for row in significant.limit(max_terms)
        .union(frequent.limit(num_frequent))
        .collect()
    }


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's overall and toxic document frequency per slice of a few megabytes."""
    for batch in batches:
        for chunk in slice_texts(batch["text"], 4 << 20):
            occurrences = _iter_term_hashes(tokenize_alphanumeric(batch["text"][chunk]))
            pair_keys = np.concatenate(
                [hashes << 63 - TERM_BITS | row for row, hashes in occurrences]
            )
            hashes, rows = np.divmod(
                np.unique(pair_keys, return_counts=True)[0], 1 << 63 - TERM_BITS
            )
            terms, doc_freqs = np.unique(hashes, return_counts=True)
            toxic_freqs = np.diff(
                counts_to_offsets(batch["label"][chunk].to_numpy()[rows])[
                    counts_to_offsets(doc_freqs)
                ]
            )
            yield pa.record_batch(
                {"term": terms, "texts": doc_freqs, "toxic": toxic_freqs}
            )


def toxicity(model: ToxicityModel, text_col: str = "text") -> Column:
    """Score each full text from 0 to 1. Null and empty texts score as having no known terms."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows in slice_texts(texts):
            scores[rows] = model.machine.probabilities(
                extract_term_features(texts[rows], model.terms)
            )
        return pa.array(scores)

    return score(sanitize_utf8(text_col))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`, else 0) for each row."""
    scores = documents.select(document_id(), toxicity(model).alias("score"))
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    return documents.filter(toxicity(model) < threshold)
