"""Reports that apply the corpus operators to full tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.llm.corpus import in_fold, read_table
from footfall.llm.decontamination import find_leaks
from footfall.llm.jaccard.join import JaccardJoin
from footfall.llm.language import identify_languages, fit_language_profiles
from footfall.llm.license_notices import build_standard_templates
from footfall.llm.licenses import scan_licenses
from footfall.llm.mixing import SourceMix, assign_round_robin_weights
from footfall.llm.neighbours import RELAXATION, build_index, find_nearest_neighbours
from footfall.llm.token_counts import count_tokens
from footfall.llm.toxicity import fit_toxicity_model, score_toxicity
from footfall.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from footfall.runtime import create_literal_table

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
TOKENIZER_FILE = "piece_bpe_32k.model"
QUERY_ID_MODULUS = 100


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its link count."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = create_literal_table(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for the notices of common public licences."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), build_standard_templates(spark)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and matching passage."""
    documents = read_table(spark, data_dir, "documents")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _with_holdout_flag(score_toxicity(documents, model), is_held_out)


def source_mix(
    spark: SparkSession, data_dir: str, budget: float = MIX_BUDGET
) -> DataFrame:
    """Return each document's sampled word count in a mix of `budget` times the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    return SourceMix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    ).plan(budget)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a third of the documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    profiles = fit_language_profiles(documents.filter(~is_held_out))
    return _with_holdout_flag(identify_languages(documents, profiles), is_held_out)


def document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens. The model defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), model_file)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, relaxation: float = RELAXATION
) -> DataFrame:
    """Find the 10 nearest neighbours, among all embeddings, for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return find_nearest_neighbours(build_index(vectors), queries, relaxation=relaxation)


def _with_holdout_flag(predictions: DataFrame, is_held_out: Column) -> DataFrame:
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )
