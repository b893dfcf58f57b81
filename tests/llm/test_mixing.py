"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from footfall.llm import mixing, reports
from footfall.llm.mixing import SourceMix, assign_round_robin_weights
from tests.comparison import assert_rows, to_normalized_rows
from tests.llm.texts import DOCUMENT_SCHEMA, with_conflicting_columns

SOURCED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"
WEIGHT_SCHEMA = "source string, weight double"


def test_targets_match_known_values_with_cascading_cap(frame):
    rows = [
        (1, "w " * 10, "B"),
        (2, "w " * 100, "a"),
        (3, "w " * 45, "é"),
        (4, "w " * 45, None),
    ]
    documents_df = frame(rows, SOURCED_DOCUMENT_SCHEMA)
    weights_df = assign_round_robin_weights(documents_df, [3, 1, 2])
    assert_rows(weights_df, [("B", 3.0), ("a", 1.0), ("é", 2.0), (None, 3.0)])
    assert_rows(
        SourceMix(documents_df, weights_df)
        .plan(1.5)
        .select("doc_id", "target", "taken"),
        [(1, 20.0, 20), (2, 100.0, 100), (3, 90.0, 90), (4, 90.0, 90)],
    )


@pytest.mark.parametrize("bucket_bits", [12, 3])
def test_thresholds_match_full_sort_and_larger_budgets_select_supersets(
    frame, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), rng.choice("aaabc"))
        for doc_id in range(600)
    ]
    documents_df = frame(rows, SOURCED_DOCUMENT_SCHEMA)
    mix = SourceMix(
        documents_df, frame([("a", 2.0), ("b", 1.0), ("c", 0.5)], WEIGHT_SCHEMA)
    )
    sort_key = shiftrightunsigned(xxhash64("doc_id", lit(0)), 4)
    previous_copies = Counter()
    for budget in (0.3, 1.2):
        plan_rows, cumulative_sizes = mix.plan(budget).orderBy(
            sort_key
        ).collect(), defaultdict(int)
        for row in plan_rows:
            epochs, remainder = divmod(row.target, row.source_size)
            assert row.copies == epochs + (
                cumulative_sizes[row.source] + row.size / 2 <= remainder
            )
            assert row.copies >= previous_copies[row.doc_id]
            cumulative_sizes[row.source] += row.size
        assert sum({r.source: r.target for r in plan_rows}.values()) == pytest.approx(
            budget * sum(cumulative_sizes.values())
        )
        previous_copies = Counter({row.doc_id: row.copies for row in plan_rows})
    assert Counter(row.doc_id for row in mix.take(1.2).collect()) == previous_copies


def test_handles_edge_case_rows(frame, nothing_fits_broadcast):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (3, "w\u00a0w " * 100_000, "a"),
        (None, "w", None),
    ]
    rows += [(4, "w w", "b")] * 2 + [(5, "", "blank"), (6, "w", "unweighted")]
    weights_df = frame(
        [("a", 1.0), ("b", 1.0), (None, 1.0), ("blank", 1.0), ("b", None)],
        WEIGHT_SCHEMA,
    )
    documents_df = with_conflicting_columns(
        frame(rows, SOURCED_DOCUMENT_SCHEMA)
    ).withColumn("epoch", lit("old"))
    mix = SourceMix(documents_df, weights_df)
    assert_rows(
        mix.plan(5).select("doc_id", "size", "taken"),
        [(1, 0, 0), (2, 0, 0), (3, 100_000, 200_000), (None, 1, 2)]
        + [(4, 2, 4), (4, 2, 4), (5, 0, 0), (6, 1, 0)],
    )
    sampled_df = mix.take(5)
    assert sampled_df.columns == documents_df.columns
    assert_rows(
        sampled_df.filter("doc_id = 3").select("epoch", "size"),
        [(0, "size"), (1, "size")],
    )


def test_empty_table_produces_empty_mix(frame):
    documents_df = frame([], SOURCED_DOCUMENT_SCHEMA)
    assert_rows(
        SourceMix(documents_df, assign_round_robin_weights(documents_df, [1])).plan(
            1.5
        ),
        [],
    )


def test_sample_data_mix_is_within_half_a_document_of_each_target(spark, sample_dir):
    plan_df = reports.source_mix(spark, sample_dir("sf0.01"))
    totals_df = plan_df.groupBy("source", "target").agg(F.sum("taken"), F.max("size"))
    assert all(
        abs(total - target) <= max_size / 2
        for _, target, total, max_size in to_normalized_rows(totals_df)
    )
