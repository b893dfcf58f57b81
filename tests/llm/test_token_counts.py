"""Tests for token counting against the SentencePiece reference implementation."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from footfall.llm import reports
from footfall.llm.corpus import read_table
from footfall.llm.token_counts import TokenCounter, count_tokens, read_vocabulary
from footfall.llm.transducer import compose_prefixes
from tests.comparison import assert_rows
from tests.llm.texts import DOCUMENT_SCHEMA, make_random_text, with_conflicting_columns


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], reports.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def make_edge_case_texts(pieces: list[str]) -> list[str]:
    """Generate edge-case inputs for the tokenizer.

    Covers repeated sequences that keep the transducer state from converging, concatenated
    vocabulary pieces, rare scripts and special strings.
    """
    rng = random.Random(0)
    texts = ["", " ", "<s></s><unk><0x0A>", "▁ ▁▁", "a\0b\ufffd", "𝄞𓀀梦ཨé\r\n\t"]
    for pattern in ("a", " ", "=", "-", "ab", "the", "abc", ". ", "0"):
        texts += [
            prefix + pattern * repeats
            for prefix in ("", "x", "xy")
            for repeats in (15, 127, 128, 1001)
        ]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 150))) for _ in range(300)]
    texts += [
        "".join(rng.choices("etaon-= ", k=rng.randint(1, 600))) for _ in range(300)
    ]
    return [
        *texts,
        "x" + "a" * 700_001,
        " " * 600_000,
        make_random_text(rng, 150_000).replace(" ", ""),
    ]


@pytest.mark.parametrize("max_states", [1 << 18, 50])
def test_transducer_counts_match_sentencepiece(model_file, library, max_states):
    scores, leading_space = read_vocabulary(model_file)
    texts = make_edge_case_texts(list(scores))
    counts = TokenCounter(scores, leading_space, max_states=max_states).count(
        pa.array(texts)
    )
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_prefix_scan_matches_sequential_state_transitions():
    rng = np.random.default_rng(0)
    entry_states = np.array([rng.permutation(3) + 1 for _ in range(37)]).T
    exit_states, counts = rng.integers(1, 4, size=(2, 3, 37))
    state, expected_total = entry_states[0, 0], 0
    for chunk, (lane, running_total) in enumerate(
        zip(*compose_prefixes(entry_states, exit_states, counts))
    ):
        assert entry_states[lane, chunk] == state
        state = exit_states[lane, chunk]
        expected_total = expected_total + counts[lane, chunk]
        assert running_total == expected_total


def test_sample_data_counts_match_sentencepiece(spark, sample_dir, library):
    data_dir, expected = sample_dir("sf0.01"), []
    for row in read_table(spark, data_dir, "documents").collect():
        num_tokens = len(library.encode(row.text))
        expected.append(
            (row.doc_id, len(row.text.encode()), num_tokens, num_tokens > 4096)
        )
    assert_rows(reports.document_tokens(spark, data_dir), expected)


def test_handles_edge_case_rows(frame, model_file):
    rows = [(1, None), (2, ""), (None, "é"), (3, "a b"), (3, "a b"), (4, "a b c")]
    assert_rows(
        count_tokens(
            with_conflicting_columns(frame(rows, DOCUMENT_SCHEMA)), model_file, limit=2
        ),
        [(1, 0, 0, False), (2, 0, 0, False), (None, 2, 1, False)]
        + [(3, 3, 2, False), (3, 3, 2, False), (4, 5, 3, True)],
    )
    assert_rows(count_tokens(frame([], DOCUMENT_SCHEMA), model_file), [])
