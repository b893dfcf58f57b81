"""Detect licence notices in documents using only DataFrame functions.

MinHash LSH band keys are computed for sliding windows of each text and joined to an index of the
templates' band keys. Each candidate template is then verified with an exact count of its shingles
that occur in the passage.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.corpus import document_id
from footfall.operators.joins import fits_broadcast, join_lookup
from footfall.runtime import materialize


@dataclass(frozen=True)
class ScanSettings:
    """The match threshold, and the window and LSH parameters used to find candidates.

    Shingles default to three words, the length of the shortest notices. Each window holds `window`
    shingles, and a new window starts every `stride` words.
    """

    min_containment: float = 0.8
    collision_probability: float = 0.999
    shingle_words: int = 3
    window: int = 4
    stride: int = 2
    rows_per_band: int = 2

    def __post_init__(self):
        if not 0 < self.collision_probability < 1 or not 0 < self.min_containment <= 1:
            raise ValueError(
                "min_containment and collision_probability must lie between 0 and 1"
            )
        if not 1 <= self.stride <= self.window or self.least_similarity <= 0:
            raise ValueError(
                "these windows cannot guarantee to find such a low containment"
            )

    @property
    def shortest_windowed(self) -> int:
        """Minimum passage length, in shingles, that is guaranteed to cover a full window."""
        return self.window + self.stride - 1

    @property
    def least_similarity(self) -> float:
        """Lower bound on the Jaccard similarity of the best window in a matching passage.

        Of the disjoint windows that the passage covers, at least one has no more than the average
        number of mismatched shingles. Short templates are the worst case.
        """
        mismatch_rate = 1 - Fraction(self.min_containment).limit_denominator(10_000)
        lengths = range(self.shortest_windowed, 100 * self.window)
        max_mismatches = max(
            int(mismatch_rate * n) // ((n - self.stride + 1) // self.window)
            for n in lengths
        )
        return (self.window - max_mismatches) / (self.window + max_mismatches)

    @property
    def bands(self) -> int:
        """Minimum number of bands for the best window to collide with `collision_probability`."""
        miss_prob = 1 - self.least_similarity**self.rows_per_band
        return (
            math.ceil(math.log(1 - self.collision_probability, miss_prob))
            if miss_prob
            else 1
        )


def scan_licenses(
    documents: DataFrame, templates: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Find the licences in each document by matching `templates` (`license_id`, `family`, `text`).

    Returns one row per `doc_id` and `license_id`, with its `family`, the best `containment` and the
    number of matched `shingles`. Licences in a family have similar wording, so one notice may match
    several. Only those with the family's highest containment are reported, including ties. A
    licence with a null family is treated as its own family.

    Words are case-insensitive runs of letters and digits. Containment is the fraction of a
    template's distinct shingles found in a passage of about twice its length. A verbatim notice is
    always found, at any position in a text of any length. Null and empty texts produce no rows, and
    rows with a duplicate or null id are reported together. A template shorter than one shingle
    matches nothing. If either input is empty, the result is empty.
    """
    texts = documents.select(document_id(), _tokenize("text").alias("words"))
    templates = _shingle_templates(templates, settings)
    passages = _find_candidate_passages(
        texts, _build_band_index(templates, settings), settings
    )
    candidates = join_lookup(
        passages, templates.drop("words"), "template", costly_facts=True
    )
    overlap = size(
        array_intersect("wanted", _build_shingles("passage", settings.shingle_words))
    )
    score = struct(
        (overlap / size("wanted")).alias("containment"), overlap.alias("shingles")
    )
    matches = (
        candidates.groupBy("doc_id", "license_id", "family")
        .agg(F.max(score).alias("score"))
        .filter(col("score.containment") >= settings.min_containment)
    )
    max_containment = F.max("score.containment").over(
        Window.partitionBy("doc_id", "family")
    )
    best_matches = matches.withColumn("best", max_containment).filter(
        "score.containment = best"
    )
    return best_matches.select("doc_id", "license_id", "family", "score.*")


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words_col: str, width: int) -> Column:
    """Build string shingles from an array column that holds at least `width` words."""
    starts = sequence(lit(1), size(words_col) - width + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, width), " ")
    )


def _shingle_templates(templates: DataFrame, settings: ScanSettings) -> DataFrame:
    family = coalesce("family", "license_id").alias("family")
    valid_templates = (
        templates.select("license_id", family, _tokenize("text").alias("words"))
        .filter(size("words") >= settings.shingle_words)
        .distinct()
    )
    shingles = array_distinct(_build_shingles("words", settings.shingle_words))
    return materialize(
        valid_templates.withColumns(
            {"template": xxhash64(*valid_templates.columns), "wanted": shingles}
        )
    )


def _compute_band_keys(
    texts: DataFrame, stride: int, settings: ScanSettings
) -> DataFrame:
    """Return one row per window of `words` and LSH band, with its `start`, `band` and `key`.

    Templates too short to cover a window use single-shingle windows, whose MinHash is the shingle's
    hash; these use the bands -1, -2 and so on. Windows and bands are exploded instead of built as
    arrays so that the whole step runs as nested loops in generated code.
    """
    shingle_count = size("words") - settings.shingle_words + 1
    starts = when(shingle_count > 0, sequence(lit(0), shingle_count - 1, lit(stride)))
    windows = texts.select("*", explode(starts).alias("start"))
    word_hashes = [
        F.hash(get("words", col("start") + offset)).alias(f"word_{offset}")
        for offset in range(settings.window + settings.shingle_words - 1)
    ]
    shingle_hashes = {
        f"shingle_{offset}": F.hash(
            *[f"word_{offset + i}" for i in range(settings.shingle_words)]
        ).cast("long")
        for offset in range(settings.window)
    }
    windows = windows.select("*", *word_hashes).withColumns(shingle_hashes)

    # Multiplying 32-bit hashes by an odd number permutes them.
    factor_cols = [f"factor_{i}" for i in range(settings.rows_per_band)]
    bands = [
        struct(
            lit(band).alias("band"),
            *[
                lit(Random(f"{band} {name}").getrandbits(31) | 1).alias(name)
                for name in factor_cols
            ],
        )
        for band in range(-stride, settings.bands)
    ]
    minhashes = [
        least(
            *[
                (col(name) * col(factor)).bitwiseAND(0xFFFFFFFF)
                for name in shingle_hashes
            ]
        )
        for factor in factor_cols
    ]
    key = when(col("band") >= 0, xxhash64("band", *minhashes))
    for offset in range(stride):
        key = key.when(col("band") == -1 - offset, xxhash64(f"shingle_{offset}"))
    banded = windows.select(
        *texts.columns, "start", *shingle_hashes, inline(array(*bands))
    )
    return banded.select(*texts.columns, "start", "band", key.alias("key"))


def _build_band_index(templates: DataFrame, settings: ScanSettings) -> DataFrame:
    """Index the band keys of template windows at every `offset`, so any alignment can match."""
    shingle_count = size("words") - settings.shingle_words + 1
    is_full_window = (col("band") >= 0) & (
        col("start") + settings.window <= shingle_count
    )
    is_indexed = when(
        shingle_count >= settings.shortest_windowed, is_full_window
    ).otherwise(col("band") < 0)
    keys = _compute_band_keys(
        templates.select("template", "words"), 1, settings
    ).filter(is_indexed)
    offset = col("start").alias("offset")
    length = size("words").alias("length")
    return materialize(keys.select("key", "template", offset, length))


def _find_candidate_passages(
    texts: DataFrame, index: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return the distinct `doc_id`, `template` and `passage` of words around each LSH collision."""
    margin = floor(col("length") / 2).cast("int") + settings.window
    passage_start = greatest(col("start") - col("offset") - margin, lit(0)) + 1
    span_cols = {"first": passage_start, "extent": col("length") + 2 * margin}
    if fits_broadcast(index):
        keys = _compute_band_keys(texts, settings.stride, settings)
        collisions = keys.join(broadcast(index), "key").withColumns(span_cols)
    else:
        # Join collisions back to their texts on a row hash, since ids may be null or duplicated.
        texts = texts.withColumn("row", xxhash64("doc_id", "words"))
        keys = _compute_band_keys(texts, settings.stride, settings).select(
            "row", "start", "key"
        )
        spans = join_lookup(keys, index, "key", spread_by="row").withColumns(span_cols)
        spans = materialize(spans.select("row", "template", *span_cols).distinct())
        collisions = join_lookup(texts, spans, "row")
    passage = F.slice("words", col("first"), col("extent")).alias("passage")
    return collisions.select("doc_id", "template", passage).distinct()
