"""Tests for license scanning."""

import random
import re

import pytest

from footfall.llm.license_notices import (
    TEMPLATE_SCHEMA,
    get_standard_notices,
    build_standard_templates,
)
from footfall.llm.licenses import ScanSettings, scan_licenses
from tests.comparison import assert_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_index(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits_broadcast")


def trigrams(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_standard_notices_match_only_their_own_license_at_any_offset(spark, frame):
    rng, rows, expected = random.Random(0), [], []
    for license_id, notice in get_standard_notices():
        for words_before, words_after in [(0, 0), (1, 9), (30, 0)]:
            expected.append((len(rows), license_id, 1.0))
            text = f"{make_random_text(rng, words_before)} {notice.upper()}! {make_random_text(rng, words_after)}"
            rows.append((len(rows), text.replace(" ", "\n * ", 2)))
    matches_df = scan_licenses(
        frame(rows, DOCUMENT_SCHEMA), build_standard_templates(spark)
    )
    assert "Python" not in matches_df._jdf.queryExecution().executedPlan().toString()
    assert_rows(matches_df.select("doc_id", "license_id", "containment"), expected)


def test_scan_of_edited_notices_matches_brute_force(frame, either_index):
    rng = random.Random(1)
    templates = [
        (f"L{num_words}", None, make_random_text(rng, num_words))
        for num_words in (4, 7, 12, 40, 150)
    ]
    texts = [
        f"{make_random_text(rng, rng.randint(0, 50))} {apply_random_edits(rng, text, num_edits)} {make_random_text(rng, 20)}"
        for _, _, text in templates
        for num_edits in [0, 1, 1, 1, 2, 2, 3, 5, 8, 13, 21]
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for license_id, _, template in templates:
            overlap = len(trigrams(text) & trigrams(template))
            if overlap / len(trigrams(template)) >= 0.8:
                expected.append((doc_id, license_id, overlap))
    documents_df = frame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    overlap = scan_licenses(documents_df, frame(templates, TEMPLATE_SCHEMA))
    assert 15 < len(expected) < len(texts)
    assert_rows(overlap.select("doc_id", "license_id", "shingles"), expected)


def test_handles_edge_case_rows(frame, either_index):
    long_text = f"{make_random_text(random.Random(2), 200_000)} all rights reserved"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, long_text),
        (None, "All rights reserved."),
    ]
    rows += [(5, "All rights reserved")] * 2
    templates = [(license_id, "f", "all rights reserved") for license_id in "AAB"]
    templates += [("C", "f", None), ("D", "f", "all rights")]
    documents_df = with_conflicting_columns(frame(rows, DOCUMENT_SCHEMA))
    assert_rows(
        scan_licenses(documents_df, frame(templates, TEMPLATE_SCHEMA)),
        [
            (doc_id, license_id, "f", 1.0, 1)
            for doc_id in (4, 5, None)
            for license_id in "AB"
        ],
    )


def test_handles_empty_tables(spark, frame):
    assert_rows(
        scan_licenses(frame([], DOCUMENT_SCHEMA), build_standard_templates(spark)), []
    )
    assert_rows(
        scan_licenses(
            frame([(1, "a b c")], DOCUMENT_SCHEMA), frame([], TEMPLATE_SCHEMA)
        ),
        [],
    )


def test_band_count_meets_target_collision_probability():
    settings = ScanSettings()
    assert settings.least_similarity == 0.6
    assert (
        (1 - 0.6**2) ** settings.bands <= 0.001 < (1 - 0.6**2) ** (settings.bands - 1)
    )
    with pytest.raises(ValueError, match="cannot guarantee"):
        ScanSettings(min_containment=0.3)
