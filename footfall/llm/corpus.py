"""Corpus table schemas and helpers shared across operators.

All operators follow these conventions:

- They read only their documented columns. Other columns may have any name, and filters pass them
  through unchanged.
- Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
- `doc_id` should uniquely identify a document. Row-wise operators return duplicate results for
  duplicate rows and accept null ids; other operators document how they handle such rows.
"""

import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    dense_rank,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
TEXTS_PER_SAMPLE_BUCKET = 100
MAX_TASKS = 100_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which should have at least its `SCHEMAS` columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitize_utf8(text: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(text).cast("string"), lit("")))


def document_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in `fold`, assigned by the CRC-32 of its id as a string."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` documents per non-null label, as `doc_id`, `label` and `text`.

    Documents with the lowest id hashes are selected, so the sample is deterministic. Selection uses
    only `labels`: a loose hash threshold prefilters the rows, then ranking within many small
    buckets enforces the limit.
    """
    labels = labels.select(document_id(), "label").dropna()
    hash_fraction = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    candidates_df = join_lookup(
        labels, labels.groupBy("label").count(), "label"
    ).filter(hash_fraction * col("count") < 2 * max_per_label + TEXTS_PER_SAMPLE_BUCKET)
    num_buckets = math.ceil(max_per_label / TEXTS_PER_SAMPLE_BUCKET)
    bucket_window = Window.partitionBy(
        "label", pmod(F.hash("doc_id"), lit(num_buckets))
    )
    sampled_df = candidates_df.withColumn(
        "place", dense_rank().over(bucket_window.orderBy(hash_fraction, "doc_id"))
    ).filter(
        (col("place") <= max_per_label // num_buckets) | (col("count") <= max_per_label)
    )
    sampled_df = materialize(sampled_df.select("doc_id", "label").distinct())
    texts_df = join_lookup(
        documents.select(document_id(), "text"), sampled_df, "doc_id"
    )
    return texts_df.select("doc_id", "label", sanitize_utf8().alias("text"))


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `documents` with `excluded_df` on `doc_id`, preserving all document columns."""
    packed_df = documents.select(document_id(), struct("*").alias("row"))
    excluded_ids_df = materialize(excluded_df.select(document_id()))
    return join_lookup(packed_df, excluded_ids_df, "doc_id", "anti").select("row.*")


def repartition_by_part(df: DataFrame, part_column: str, num_parts: int) -> DataFrame:
    """Repartition by the zero-based part id in `part_column`, with one partition per part.

    Shuffle tracking overhead grows with map tasks times reduce tasks, so the partition count is
    capped at `MAX_TASKS`. Beyond that, parts are spread evenly across tasks, which process them
    one at a time.
    """
    return df.repartitionById(min(num_parts, MAX_TASKS), part_column)


def broadcast_with_worker_cache[T](
    spark: SparkSession, build: Callable[..., T], *data: Any
) -> Callable[[], T]:
    """Broadcast plain `data` and return a function that tasks call to get `build(*data)`.

    The caller must check that `data` is small enough to broadcast. The built object is cached in
    the broadcast value, so later tasks on the same Python worker reuse it.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build
