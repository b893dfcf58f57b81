"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds its three letter
vectors by rotating them by position and multiplying them. A text's vector bundles (sums) its
trigrams, and a language's prototype bundles its texts. See Joshi, Halseth and Kanerva, "Language
Geometry Using Random Indexing" (2016).
"""

import hashlib
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from footfall.llm.corpus import document_id, sanitize_utf8, sample_training_texts

DIMENSIONS = 2048
TEXTS_PER_LANGUAGE = 5000
MAX_LANGUAGES = 2000
MIN_SCORE = 0.08
UNDETERMINED = "und"
CHUNK_CHARACTERS = 1 << 18

_SPACE_CODE_POINT = ord(" ")
_LETTER_BITS = 21
_LETTER_MASK = (1 << _LETTER_BITS) - 1
_TRIGRAM_BATCH_SIZE = 15 * 64
_NIBBLE_LSB_MASK = np.uint64(0x1111_1111_1111_1111)
# Unit vectors are quantized to integer multiples of this step so their sum is order-independent.
_QUANTIZATION_STEP = 2.0**-24


class LanguageProfiles(NamedTuple):
    """Languages in code-point order, and a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


class _TrigramCounts(NamedTuple):
    trigrams: np.ndarray
    counts: np.ndarray


class Encoder:
    """Encodes texts as hypervectors. Signs are stored as bits, so binding is an XOR."""

    def __init__(self, dimensions: int, chunk_size: int = CHUNK_CHARACTERS):
        self._dimensions = dimensions
        self._stretch = chunk_size
        self._row_of = np.full(sys.maxunicode + 1, -1, dtype=np.int32)
        self._rows: dict[str, int] = {}
        self._is_letter = np.empty(0, dtype=bool)
        self._rotated = np.empty((3, 0, dimensions // 8), dtype=np.uint8)
        self._learn([_SPACE_CODE_POINT])

    def unit_vector(self, text: str) -> np.ndarray | None:
        """Return the normalized sum of the trigram vectors of `text`, or None if it has no letters.

        Case is ignored, and word separators collapse to a single space. Trigram counts are
        log-scaled so that a heavily repeated word cannot dominate the vector.
        """
        trigrams, counts = reduce(
            _merge_trigram_counts, self._trigram_tallies(f"{text} ")
        )
        if not self._is_letter[trigrams >> _LETTER_BITS & _LETTER_MASK].any():
            return None
        vector = self._bundle(np.repeat(trigrams, np.frexp(counts)[1]))
        return vector / max(np.linalg.norm(vector), 1)

    def _trigram_tallies(self, text: str) -> Iterator[_TrigramCounts]:
        """Yield counts of the trigrams ending in each chunk of `text`; chunking limits memory use."""
        rows = np.zeros(1, dtype=np.int64)
        for start in range(0, len(text), self._stretch):
            chunk_rows = np.append(
                rows[-1], self._letter_rows(text[start : start + self._stretch])
            )
            rows = np.append(
                rows[-2:], chunk_rows[1:][(chunk_rows[1:] | chunk_rows[:-1]) > 0]
            )
            trigrams = (
                rows[:-2] << 2 * _LETTER_BITS | rows[1:-1] << _LETTER_BITS | rows[2:]
            )
            yield _TrigramCounts(*np.unique(trigrams, return_counts=True))

    def _bundle(self, trigrams: np.ndarray) -> np.ndarray:
        letters = trigrams >> _LETTER_BITS * np.arange(3)[:, None] & _LETTER_MASK
        negative_counts = 0
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            batch = letters[:, start : start + _TRIGRAM_BATCH_SIZE]
            trigram_vectors = np.zeros(
                (-(-batch.shape[1] // 15) * 15, self._dimensions // 8), dtype=np.uint8
            )
            for rotated, rows in zip(self._rotated, batch):
                trigram_vectors[: len(rows)] ^= rotated.take(rows, axis=0)
            negative_counts += _count_set_bits_by_column(trigram_vectors)
        return len(trigrams) - 2.0 * negative_counts

    def _letter_rows(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        rows = self._row_of.take(code_points)
        if rows.min() < 0:
            self._learn(np.unique(code_points[rows < 0]).tolist())
            rows = self._row_of.take(code_points)
        return rows

    def _learn(self, code_points: list[int]) -> None:
        """Assign vectors to unseen characters, derived deterministically from the letter alone."""
        num_known = len(self._rows)
        for code_point in code_points:
            is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
            letter = chr(code_point).lower()[0] if is_word_char else " "
            self._row_of[code_point] = self._rows.setdefault(letter, len(self._rows))
        new_letters = list(self._rows)[num_known:]
        num_bytes = self._dimensions // 8
        digests = b"".join(
            hashlib.shake_128(letter.encode()).digest(num_bytes)
            for letter in new_letters
        )
        bits = np.unpackbits(
            np.frombuffer(digests, np.uint8).reshape(len(new_letters), num_bytes),
            axis=1,
        )
        rotated = [
            np.packbits(np.roll(bits, shift, axis=1), axis=1) for shift in range(3)
        ]
        self._rotated = np.concatenate([self._rotated, rotated], axis=1)
        self._is_letter = np.append(
            self._is_letter, np.fromiter(map(str.isalpha, new_letters), bool)
        )


def _merge_trigram_counts(
    first: _TrigramCounts, second: _TrigramCounts
) -> _TrigramCounts:
    trigrams, inverse = np.unique(
        np.append(first.trigrams, second.trigrams), return_inverse=True
    )
    return _TrigramCounts(
        trigrams, np.bincount(inverse, np.append(first.counts, second.counts))
    )


def _count_set_bits_by_column(packed: np.ndarray) -> np.ndarray:
    """Sum bit-packed rows by column, 15 rows at a time so the 4-bit counters cannot overflow."""
    groups = packed.view(np.uint64).reshape(15, len(packed) // 15, -1)
    nibble_counts = [(groups >> bit & _NIBBLE_LSB_MASK).sum(axis=0) for bit in range(4)]
    nibble_counts = np.hstack(nibble_counts).view(np.uint8)
    return (
        np.hstack([nibble_counts & 15, nibble_counts >> 4])
        .sum(axis=0, dtype=np.uint16)
        .astype(np.int32)
    )


def fit_language_profiles(
    documents: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    dimensions: int = DIMENSIONS,
) -> LanguageProfiles:
    """Fit a prototype for each non-null `lang` from at most `texts_per_language` full texts.

    Texts are weighted equally, and those without letters are skipped. Input without labelled texts
    produces empty profiles.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_vectors_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(dimensions)
        sums = defaultdict(int)
        for batch in batches:
            for language, text in zip(batch["label"].to_pylist(), batch["text"]):
                if (vector := encoder.unit_vector(text.as_py())) is not None:
                    sums[language] += np.rint(vector / _QUANTIZATION_STEP).astype(
                        np.int64
                    )
        if sums:
            yield pa.record_batch(
                {"language": list(sums), "vector": list(sums.values())}
            )

    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    dimension_totals = (
        sample_training_texts(documents, labels, texts_per_language)
        .mapInArrow(sum_vectors_by_language, "language string, vector array<bigint>")
        .select("language", posexplode("vector"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("total"))
    )
    ordered_totals = sort_array(collect_list(struct("pos", "total")))["total"]
    rows = sorted(
        dimension_totals.groupBy("language").agg(ordered_totals).take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has over {MAX_LANGUAGES} values; it should name languages"
        )
    sums = np.array([vector for _, vector in rows], dtype=float).reshape(-1, dimensions)
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return LanguageProfiles([language for language, _ in rows], sums / norms)


def predict_language(profiles: LanguageProfiles, text_column: str = "text") -> Column:
    """Return a struct of the full text's nearest language, `lang_pred`, and its cosine `score`.

    Negative similarities are clipped to 0, and ties go to the first language. Null texts and texts
    without letters get `und` with score 0, as does every text if `profiles` has no languages.
    """
    languages, prototypes = profiles

    @arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(prototypes.shape[1])
        for texts in batches:
            predictions = [UNDETERMINED] * len(texts)
            scores = np.zeros(len(texts))
            for row, text in enumerate(texts if languages else ()):
                if (vector := encoder.unit_vector(text.as_py())) is not None:
                    similarities = np.einsum("ij,j->i", prototypes, vector)
                    predictions[row], scores[row] = (
                        languages[similarities.argmax()],
                        similarities.max(),
                    )
            columns = [pa.array(predictions, pa.string()), pa.array(scores.clip(0, 1))]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return identify(sanitize_utf8(text_column))


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id` with the `lang_pred` and `score` from `predict_language`."""
    predictions = documents.select(
        document_id(), predict_language(profiles).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    allowed_languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents predicted to be in `allowed_languages` with a score of at least `min_score`.

    All columns are preserved. By default every fitted language is allowed, and `min_score` is about
    four standard deviations above chance, so texts without letters or in unknown scripts are dropped.
    """
    prediction = predict_language(profiles)
    allowed_languages = list(
        profiles.languages if allowed_languages is None else allowed_languages
    )
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
