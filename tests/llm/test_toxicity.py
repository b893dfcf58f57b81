"""Tests for the toxicity model. The toxic terms and group names are made up."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import desc

from footfall.llm import reports
from footfall.llm.corpus import read_table
from footfall.llm.factorization import FactorizationMachine, SparseRows
from footfall.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.comparison import assert_rows, to_normalized_rows
from tests.llm.texts import DOCUMENT_SCHEMA, make_random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 6, (6, 3))))
    x = np.array([0.5, 0, 1, 0, 0.25, 0])
    pairwise_sum = np.triu(model.factors @ model.factors.T * np.outer(x, x), 1).sum()
    rows = SparseRows(np.flatnonzero(x), x[x > 0], np.array([0, 3]))
    expected = 1 / (1 + np.exp(-model.bias - model.weights @ x - pairwise_sum))
    assert model.probabilities(rows) == pytest.approx(expected)


def test_learns_non_additive_feature_interactions(frame):
    """Each word is equally common in both classes, so only the word pair predicts the label."""
    rng, rows = random.Random(1), []
    for doc_id in range(2000):
        word_idx = rng.randrange(2)
        target_idx = rng.randrange(2)
        text = f"{['grob', 'snell'][word_idx]} {make_random_text(rng, 10)} {['zorks', 'weather'][target_idx]}"
        rows.append((doc_id, text, int(word_idx == target_idx)))
    labelled_df = frame(rows, f"{DOCUMENT_SCHEMA}, toxic int")
    scores_df = score_toxicity(
        labelled_df,
        fit_toxicity_model(labelled_df, labelled_df.filter("doc_id < 1600")),
    )
    held_out_df = scores_df.join(labelled_df, "doc_id").filter("doc_id >= 1600")
    assert held_out_df.filter("predicted = toxic").count() >= 380


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    scores_df = reports.toxicity_scores(spark, data_dir)
    rows = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows
    )
    for label, min_recall in [(0, 0.99), (1, 0.88)]:
        is_correct = [
            r.predicted == label for r in rows if r.held_out and r.toxic == label
        ]
        assert np.mean(is_correct) > min_recall


def test_handles_edge_case_rows(frame):
    rng = random.Random(2)
    rows = [
        (n, make_random_text(rng, 5 * n) + " grob snell" * (n % 2), n % 2)
        for n in range(200)
    ]
    labelled_df = frame(
        [*rows, (200, None, 0), (201, "grob", None), rows[1]],
        f"{DOCUMENT_SCHEMA}, toxic int",
    )
    model = fit_toxicity_model(
        with_conflicting_columns(labelled_df), with_conflicting_columns(labelled_df)
    )
    refitted_model = fit_toxicity_model(
        labelled_df.repartition(7), labelled_df.orderBy(desc("doc_id"))
    )
    assert np.array_equal(model.machine.factors, refitted_model.machine.factors)

    long_text = make_random_text(rng, 200_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} GROB, Snell!"),
    ]
    documents_df = with_conflicting_columns(frame(edge_cases, DOCUMENT_SCHEMA))
    scores = {
        doc_id: score
        for doc_id, score, _ in to_normalized_rows(score_toxicity(documents_df, model))
    }
    assert scores[1] == scores[2] < 0.5 and scores[4] > scores[3]
    filtered_df = drop_toxic(
        documents_df, model, threshold=(scores[3] + scores[4]) / 2
    ).filter("doc_id > 2")
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id"), [(3,), (3,)])


def test_model_fitted_without_labels_drops_no_documents(frame):
    documents_df = frame([(1, "grob")], DOCUMENT_SCHEMA)
    model = fit_toxicity_model(documents_df, frame([], LABEL_SCHEMA))
    assert_rows(drop_toxic(documents_df, model), [(1, "grob")])
    assert_rows(score_toxicity(frame([], DOCUMENT_SCHEMA), model), [])
