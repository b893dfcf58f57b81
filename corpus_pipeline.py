"""Build a training data mix from raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All columns of `docs` pass through unchanged,
regardless of name, and empty input produces empty output. Texts are evaluated without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import read_table
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jaccard.join import drop_near_duplicates
from footfall.llm.language import filter_by_language, fit_language_profiles
from footfall.llm.mixing import SourceMix, assign_round_robin_weights
from footfall.llm.reports import MIX_BUDGET, SOURCE_WEIGHTS
from footfall.llm.toxicity import drop_toxic, fit_toxicity_model
from footfall.runtime import build_session, resolve_output_folder
from footfall.sinks.partitions import write_new_table


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language profile fitted on rows with a non-null `lang`.

    Texts that are null, empty or contain no letters are dropped. Duplicates get the same result.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.5 or higher under a toxicity model trained on non-null `labels`.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Identical rows count as duplicates. Rows with null or blank text or a null id are kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times by source weight, numbering the copies in `epoch`.

    A null source forms its own group, null text counts as zero words, and duplicate rows are
    sampled together.
    """
    return SourceMix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).take(
        MIX_BUDGET
    )


STAGES = [
    ("language_id", in_known_languages),
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("source_mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet in the new directory `output`.

    By default, the directory is created under `spark.checkpoint.dir`.
    """
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_new_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for each stage's result"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline", args.local_cores)
    print(f"{run(spark, args.data, args.output).count()} documents in the mix")


if __name__ == "__main__":
    main()
