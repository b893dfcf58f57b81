"""Tests for benchmark contamination detection."""

import random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.decontamination import (
    HammingIndex,
    ShingledText,
    drop_contaminated,
    find_leaks,
    compute_simhashes,
    compute_weighted_words,
)
from tests.comparison import assert_rows, to_normalized_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def max_window_similarity(text: str, item: str) -> float:
    def get_shingles(words: list[str]) -> set[tuple]:
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    def sum_weights(shingles: set[tuple]) -> int:
        return sum(min(len(word), 8) for shingle in shingles for word in shingle)

    words = text.split()
    window_size = len(item.split())
    item_shingles = get_shingles(item.split())
    windows = [
        get_shingles(words[start : start + window_size]) for start in range(len(words))
    ]
    return max(sum_weights(window & item_shingles) for window in windows) / sum_weights(
        item_shingles
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    queries = [
        fp ^ sum(1 << bit for bit in rng.sample(range(64), i % 15))
        for i, fp in enumerate(fingerprints)
    ]
    index = HammingIndex(np.array(fingerprints, np.uint64), radius)
    actual = {
        pair
        for chunk in index.near(np.array(queries, np.uint64))
        for pair in zip(*chunk)
    }
    pairs = [(i, j) for i in range(300) for j in range(300)]
    assert actual == {
        (i, j) for i, j in pairs if (queries[i] ^ fingerprints[j]).bit_count() <= radius
    }


def test_simhash_bits_match_weighted_majority():
    words = compute_weighted_words(
        pa.array([make_random_text(random.Random(0), 40_000)])
    )
    starts = np.array([0, 5, 37_000, 39_990])
    stops = np.array([1, 25, 39_000, 40_000])
    for simhash, start, stop in zip(
        compute_simhashes(words, starts, stops), starts, stops
    ):
        hashes, weights = words.hashes[start:stop], words.weights[start:stop]
        expected_bits = [
            2 * weights[hashes >> bit & 1 == 1].sum() > weights.sum()
            for bit in range(64)
        ]
        assert simhash == sum(1 << bit for bit in range(64) if expected_bits[bit])


@pytest.mark.parametrize("index_entries", [1 << 25, 1 << 19])
def test_finds_verbatim_copies_at_any_length_and_offset(frame, index_entries):
    rng = random.Random(1)
    items = [
        (word_count, make_random_text(rng, word_count))
        for word_count in [*range(5, 70), 300, 3000]
    ]
    documents, expected = [], []
    for word_count, item in items:
        for offset in (0, rng.randint(1, 40), rng.randint(1, 40)):
            expected.append((len(documents), word_count, 1.0, offset, word_count))
            reformatted_item = item.upper().replace(" ", "!! “", 3)
            documents.append(
                (
                    len(documents),
                    f"{make_random_text(rng, offset)} {reformatted_item} {make_random_text(rng, offset)}",
                )
            )
    actual = find_leaks(
        frame(documents, DOCUMENT_SCHEMA),
        frame(items, ITEM_SCHEMA),
        index_entries=index_entries,
    )
    assert_rows(actual, expected)


def test_edited_copy_detection_matches_brute_force(frame):
    rng = random.Random(2)
    items = [make_random_text(rng, rng.randint(20, 80)) for _ in range(300)]
    texts = [
        f"{make_random_text(rng, 9)} {apply_random_edits(rng, item, rng.randint(1, 6))} {make_random_text(rng, 9)}"
        for item in items
    ]
    expected = {
        doc_id: max_window_similarity(*pair)
        for doc_id, pair in enumerate(zip(texts, items))
    }
    leaks = find_leaks(
        frame(list(enumerate(texts)), DOCUMENT_SCHEMA),
        frame(list(enumerate(items)), ITEM_SCHEMA),
    )
    actual = to_normalized_rows(leaks)
    for doc_id, item_id, similarity, _, _ in actual:
        assert doc_id == item_id and 0.75 <= similarity == pytest.approx(
            expected[doc_id]
        )
    assert len(actual) >= 0.97 * sum(
        similarity >= 0.75 for similarity in expected.values()
    )


def test_best_window_matches_brute_force_with_repeated_shingles():
    rng = random.Random(4)
    for _ in range(300):
        text, item = (
            " ".join(rng.choices(["a", "bcd"], k=rng.randint(5, n))) for n in (80, 25)
        )
        words = compute_weighted_words(pa.array([text, item]))
        similarity, _ = ShingledText(words.shingles(0, 5)[0]).best_window(
            *words.shingles(1, 5)
        )
        assert similarity == pytest.approx(max_window_similarity(text, item))


def test_finds_all_items_when_document_contains_entire_benchmark(frame):
    rng = random.Random(5)
    items = [(item_id, make_random_text(rng, 30)) for item_id in range(1000)]
    document = " ".join(f"{make_random_text(rng, 270)} {item}" for _, item in items)
    assert_rows(
        find_leaks(frame([(1, document)], DOCUMENT_SCHEMA), frame(items, ITEM_SCHEMA)),
        [(1, item_id, 1.0, 300 * item_id + 270, 30) for item_id, _ in items],
    )


def test_handles_edge_case_rows(frame):
    item = "Die Straße war naß und grün"
    items = frame(
        [(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (None, item)],
        ITEM_SCHEMA,
    )
    long_text = f"{make_random_text(random.Random(3), 300_000)} {item.upper()}"
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, long_text),
        (5, f"{item} {item}"),
        (5, item),
    ]
    documents = with_conflicting_columns(frame(rows, DOCUMENT_SCHEMA))
    expected_positions = [(4, 300_000), (5, 0), (5, 0)]
    assert_rows(
        find_leaks(documents, items),
        [
            (doc_id, item_id, 1.0, offset, 6)
            for doc_id, offset in expected_positions
            for item_id in (1, None)
        ],
    )
    clean_df = drop_contaminated(documents, items)
    assert clean_df.columns == documents.columns
    assert_rows(clean_df.select("doc_id", "text"), rows[:3])


def test_empty_inputs_return_no_leaks(frame):
    assert_rows(
        find_leaks(frame([], DOCUMENT_SCHEMA), frame([(1, "a b c d e")], ITEM_SCHEMA)),
        [],
    )
    assert_rows(
        find_leaks(frame([(1, "a b c d e")], DOCUMENT_SCHEMA), frame([], ITEM_SCHEMA)),
        [],
    )
