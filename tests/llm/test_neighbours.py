"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from footfall.llm import corpus, reports
from footfall.llm.corpus import read_table
from footfall.llm.neighbours import build_index, find_nearest_neighbours, compute_recall
from footfall.llm.vantage_tree import TreeSearch, build_tree
from tests.comparison import assert_rows
from tests.llm.texts import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"
NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def brute_force_neighbours(
    rows: list[tuple], query_stride: int, k: int = 10
) -> list[tuple]:
    expected = []
    for query_id, query in rows:
        if query_id % query_stride == 0:
            nearest = sorted(
                (math.dist(query, vector), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            )[:k]
            expected += [
                (query_id, rank, vec_id, float(f"{dist:.10g}"))
                for rank, (dist, vec_id) in enumerate(nearest, 1)
            ]
    return expected


@pytest.mark.parametrize("max_tasks", [corpus.MAX_TASKS, 3])
def test_search_without_relaxation_is_exact_with_ties_and_duplicates(
    spark, monkeypatch, max_tasks
):
    monkeypatch.setattr(corpus, "MAX_TASKS", max_tasks)
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 7, size=(900, 3)).astype(float)
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_values=1000, leaf_vectors=4)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 7 = 0"), relaxation=1, block_values=150
    )
    assert_rows(neighbours_df, brute_force_neighbours(rows, 7))


def test_higher_relaxation_compares_fewer_vectors():
    vectors = np.random.default_rng(1).normal(size=(8000, 5))
    tree = build_tree(np.arange(8000), vectors, 16)
    comparisons = [
        TreeSearch(tree, np.arange(50), vectors[:50], 10, relaxation).compared
        for relaxation in (1, 2, 4)
    ]
    assert 50 * 8000 / 3 > comparisons[0] > comparisons[1] > comparisons[2]


def test_recall_on_sample_data(spark, frame, sample_dir):
    data_dir = sample_dir("sf0.1")
    rows = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    exact_df = frame(brute_force_neighbours(rows, 100), NEIGHBOUR_SCHEMA)
    assert (
        compute_recall(reports.embedding_neighbours(spark, data_dir), exact_df) >= 0.9
    )
    assert compute_recall(exact_df.filter("rank <= 4"), exact_df) == pytest.approx(0.4)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [3.0, 4.0]),
        (13, [1.0, 1.0, 1.0]),
    ]
    rows += [(11, [3.0, 0.0])] * 2
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert_rows(
        find_nearest_neighbours(build_index(vectors_df), vectors_df),
        [(10, 1, 11, 4.0), (10, 2, 11, 4.0), (11, 1, 10, 4.0)],
    )


def test_handles_empty_tables(spark):
    vectors_df = spark.createDataFrame([(1, [1.0])], VECTOR_SCHEMA)
    assert_rows(
        find_nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df), []
    )
    assert_rows(
        find_nearest_neighbours(build_index(vectors_df), vectors_df.limit(0)), []
    )
