"""Tests for language identification. All sentences are synthetic."""

import zlib

import numpy as np
import pytest

from footfall.llm import reports
from footfall.llm.corpus import read_table, sample_training_texts
from footfall.llm.language import (
    Encoder,
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from tests.comparison import assert_rows, to_normalized_rows
from tests.llm.texts import DOCUMENT_SCHEMA, with_conflicting_columns

LABELLED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
ENGLISH_TEXT = (
    "the weather there is rather nice and the other thing is that they think it is"
)
GREEK_TEXT = "ο καιρός εκεί είναι μάλλον καλός και το άλλο είναι ότι έτσι νομίζουν"


def test_encoding_preserves_letter_order_and_ignores_case_and_non_letters():
    encode = Encoder(4096).unit_vector
    assert encode("Stone, age!") == pytest.approx(
        Encoder(4096).unit_vector("stone 12 AGE")
    )
    assert abs(encode("stone") @ encode("notes")) < 0.08
    assert encode("stone") @ encode("stony") == pytest.approx(3 / 5, abs=0.08)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    predictions_df = reports.document_languages(spark, data_dir)
    rows = predictions_df.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows
    )
    assert np.mean([r.lang_pred == r.lang for r in rows if r.held_out]) > 0.98


def test_handles_edge_case_rows(frame):
    training_rows = [
        (1, ENGLISH_TEXT, "en"),
        (2, GREEK_TEXT, "el"),
        (3, GREEK_TEXT, None),
        (4, "123", "xx"),
    ]
    training_rows += [
        (5, None, "en"),
        (6, ENGLISH_TEXT, "twin"),
        (None, GREEK_TEXT, "en"),
    ]
    profiles = fit_language_profiles(
        with_conflicting_columns(frame(training_rows, LABELLED_DOCUMENT_SCHEMA))
    )
    assert profiles.languages == ["el", "en", "twin"]

    rows = [
        (1, None),
        (2, ""),
        (3, "4 \u0301 ?"),
        (4, "天气很好"),
        (None, "other things"),
    ]
    rows += [(5, "the other " * 1000 + f"{GREEK_TEXT} " * 10_000)] * 2
    documents_df = with_conflicting_columns(frame(rows, DOCUMENT_SCHEMA))
    predictions_df = identify_languages(documents_df, profiles)
    assert_rows(
        predictions_df.filter("doc_id < 4"),
        [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
    )
    assert_rows(
        predictions_df.filter("score > 0.1").drop("score"),
        [(None, "en"), (5, "el"), (5, "el")],
    )
    filtered_df = filter_by_language(documents_df, profiles)
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id"), [(None,), (5,), (5,)])
    assert_rows(
        filter_by_language(documents_df, profiles, ["en"]).select("doc_id"), [(None,)]
    )


def test_handles_empty_tables(frame):
    profiles = fit_language_profiles(frame([], LABELLED_DOCUMENT_SCHEMA))
    assert_rows(
        identify_languages(frame([(1, ENGLISH_TEXT)], DOCUMENT_SCHEMA), profiles),
        [(1, "und", 0.0)],
    )
    assert_rows(filter_by_language(frame([], DOCUMENT_SCHEMA), profiles), [])


def test_training_sample_is_capped_per_label_and_deterministic(frame):
    rows = [
        (doc_id, "text", "rare" if doc_id < 3 else "common") for doc_id in range(2000)
    ]
    labelled_df = frame(rows, f"{DOCUMENT_SCHEMA}, label string")
    sample_df = sample_training_texts(labelled_df, labelled_df, 50)
    assert_rows(sample_df.groupBy("label").count(), [("common", 50), ("rare", 3)])
    assert_rows(
        sample_training_texts(labelled_df, labelled_df.repartition(5), 50),
        to_normalized_rows(sample_df),
    )


def test_encoding_is_independent_of_chunk_size():
    text = "  Ein  Wort, 12 -- noch ein Wort; ein wort\n\n梦 a"
    default_encoder = Encoder(256)
    for chunk_size in (1, 2, 3, 7):
        encoder = Encoder(256, chunk_size)
        assert np.array_equal(
            encoder.unit_vector(text), default_encoder.unit_vector(text)
        )
        assert (
            encoder.unit_vector("12 \u0301 -- 345") is None
            and encoder.unit_vector("  ") is None
        )
