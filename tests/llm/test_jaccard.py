"""Tests for the near-duplicate Jaccard join against a brute-force reference."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import corpus, reports
from footfall.llm.definitions import get_corpus_reference_sql
from footfall.llm.jaccard import index, packs
from footfall.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from tests.comparison import assert_rows, to_normalized_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    make_random_text,
    run_table_query,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicates(
    documents: list[tuple], threshold: str = "0.75", width: int = 5
):
    """Return similar pairs with intersection and union sizes, and each document's expected row."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in documents}
    pairs = {}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(sorted(shingles), 2):
        intersection_size = len(shingles[a] & shingles[b])
        union_size = len(shingles[a]) + len(shingles[b]) - intersection_size
        if intersection_size and intersection_size >= Fraction(threshold) * union_size:
            pairs[a, b] = intersection_size, union_size
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return pairs, [
        (d, len(shingles[d]), min(components[d]), sum(d in pair for pair in pairs))
        for d in shingles
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Build a near-duplicate cluster, an edit chain, shared passages, boilerplate and edge cases."""
    rng = random.Random(seed)
    base, footer, passage, chain = (
        make_random_text(rng, word_count) for word_count in (120, 12, 70, 90)
    )
    texts = [apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(120)]
    for _ in range(40):
        texts.append(chain := apply_random_edits(rng, chain, 2))
    texts += [
        f"{passage} {make_random_text(rng, rng.randint(1, 30))}" for _ in range(50)
    ]
    texts += [
        f"{make_random_text(rng, rng.randint(1, 40))} {footer}" for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\x0bTWO",
        "É",
        "é",
        "a\0",
        "a\u00a0b",
    ]
    texts += ["x" * 50 + "1", "x" * 50 + "2", base.upper()]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("threshold, width", [("0.75", 5), ("0.5", 2), ("1", 5)])
def test_groups_and_pairs_match_brute_force(frame, threshold, width):
    documents = make_near_duplicate_corpus(width)
    expected_pairs, expected_groups = brute_force_duplicates(
        documents, threshold, width
    )
    join = JaccardJoin(frame(documents, DOCUMENT_SCHEMA), float(threshold), width)
    assert_rows(join.groups(), expected_groups)

    canonical_ids = dict(to_normalized_rows(join.members()))
    pairs = {
        (left, right): tuple(sizes)
        for left, right, *sizes in to_normalized_rows(join.pairs())
    }
    canonical_pairs = {
        (a, b): sorted([canonical_ids[a], canonical_ids[b]])
        for a in canonical_ids
        for b in canonical_ids
    }
    expanded_pairs = {
        k: pairs[a, b]
        for k, (a, b) in canonical_pairs.items()
        if k[0] < k[1] and (a, b) in pairs
    }
    assert expanded_pairs == expected_pairs


def test_splitting_large_clusters_preserves_pairs(
    frame, monkeypatch, nothing_fits_broadcast
):
    monkeypatch.setattr(packs, "PACK_SETS", 7)
    monkeypatch.setattr(index, "LIST_SLICE", 5)
    documents = make_near_duplicate_corpus(11)
    assert_rows(
        JaccardJoin(frame(documents, DOCUMENT_SCHEMA)).groups(),
        brute_force_duplicates(documents)[1],
    )


def test_multiple_blocks_per_task_preserve_pairs(frame, monkeypatch):
    monkeypatch.setattr("footfall.llm.jaccard.sets.BLOCK_BYTES", 4096)
    monkeypatch.setattr(index, "BUCKET_ENTRIES", 64)
    monkeypatch.setattr(corpus, "MAX_TASKS", 3)
    documents = make_near_duplicate_corpus(12)
    assert_rows(
        JaccardJoin(frame(documents, DOCUMENT_SCHEMA)).groups(),
        brute_force_duplicates(documents)[1],
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(frame):
    rng = random.Random(0)
    prefix = make_random_text(rng, 100_000)
    documents = [(1, "a b c d e f g"), (2, "a b c d e f g h"), (3, "a b c d e f")]
    documents += [
        (4, f"{prefix} {make_random_text(rng, 50_000)}"),
        (5, prefix),
        (6, f"{prefix} the end"),
    ]
    actual = (
        JaccardJoin(frame(documents, DOCUMENT_SCHEMA))
        .groups()
        .select("doc_id", "component_id")
    )
    assert_rows(actual, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5)])


def test_posting_list_scan_returns_pairs_within_size_bounds():
    rng = np.random.default_rng(0)
    list_ids, sizes, max_sizes = rng.integers(5, size=200), *rng.integers(
        1, 20, size=(2, 200)
    )
    actual = {
        pair
        for chunk in index.scan_posting_lists(list_ids, sizes, max_sizes)
        for pair in zip(*chunk)
    }
    assert actual == {
        (a, b)
        for a in range(200)
        for b in range(200)
        if list_ids[a] == list_ids[b]
        and sizes[b] <= min(sizes[a], max_sizes[a])
        and sizes[a] <= max_sizes[b]
    }


def test_deduplication_keeps_one_row_per_group_with_all_columns(frame):
    rows = [
        (2, "same"),
        (1, "SAME"),
        (1, "SAME"),
        (3, None),
        (4, None),
        (None, "same"),
        (5, "own"),
    ]
    documents = with_conflicting_columns(frame(rows, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_empty_input_returns_no_rows(frame):
    assert_rows(drop_near_duplicates(frame([], DOCUMENT_SCHEMA)), [])


def test_report_matches_reference_sql(spark, sample_dir):
    report = reports.near_duplicate_groups
    data_dir = sample_dir("sf0.01")
    assert_rows(
        report(spark, data_dir),
        to_normalized_rows(
            run_table_query(get_corpus_reference_sql(report), data_dir, "documents")
        ),
    )
