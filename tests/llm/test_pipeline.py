"""End-to-end tests for the corpus pipeline on synthetic cases. The toxic terms are made up."""

import random
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from footfall.llm.corpus import SCHEMAS
from tests.llm.texts import CONFLICTING_COLUMNS, make_random_text
from tests.shop_data import make_arrow_table


def write_corpus(data_dir: Path, **rows_by_table: list) -> str:
    for table_name in ("documents", "labels", "benchmark"):
        schema = ", ".join(
            [SCHEMAS[table_name], *[f"{name} string" for name in CONFLICTING_COLUMNS]]
        )
        pq.write_table(
            make_arrow_table(rows_by_table.get(table_name, []), schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, out):
    rng = random.Random(0)
    toxic_suffix = " grob snell grob"
    texts = {
        n: make_random_text(rng, 120) + toxic_suffix * (n >= 160) for n in range(200)
    }
    labels = [(n, 1, int(n >= 160)) for n in range(190)] + [(195, None, None)]
    benchmark_text = make_random_text(rng, 30)
    texts |= {
        200: None,
        201: "",
        202: "12 345",
        203: texts[0],
        204: texts[1].upper() + " more",
    }
    texts |= {
        205: f"{make_random_text(rng, 30_000)} {benchmark_text}",
        206: make_random_text(rng, 30_000),
    }
    documents = [
        (n, text, [None, "xx"][n % 2], [None, "a", "b"][n % 3])
        for n, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*documents, documents[2]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    mix_df = corpus_pipeline.run(spark, data_dir, out)

    remaining_ids = set(texts)
    removed_ids_by_stage = [{200, 201, 202}, set(range(160, 200)), {203, 204}, {205}]
    for (stage, _), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        remaining_ids -= removed_ids
        stage_df = spark.read.parquet(f"{out}/{stage}")
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
        assert stage_df.columns == mix_df.columns[:-1]
    assert stage_df.count() == len(remaining_ids)
    sampled_keys = [(row.doc_id, row.epoch) for row in mix_df.collect()]
    assert len(set(sampled_keys)) == len(sampled_keys) > len(remaining_ids)
    assert {doc_id for doc_id, _ in sampled_keys} <= remaining_ids


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
