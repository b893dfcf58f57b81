"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest

from footfall.llm.preferences import ChatTemplate, format_preferences
from tests.comparison import assert_rows
from tests.llm.texts import with_conflicting_columns

TURN_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(
    before_role="", after_role=":", end_of_turn=";", between_turns=" "
)


def extract_mask_spans(text: str, mask: list) -> list[str]:
    return [text[start:end] for start, end in mask]


def test_formats_single_pair_with_expected_text_and_masks(frame):
    rows = [(1, side, 0, "user", "Hi 🙂") for side in ("chosen", "rejected")]
    rows += [
        (1, "chosen", 1, "assistant", "🙂 Hello"),
        (1, "rejected", 1, "assistant", "No"),
    ]
    [pair] = format_preferences(frame(rows, TURN_SCHEMA)).collect()
    assert pair.prompt == "<|im_start|>user\nHi 🙂<|im_end|>\n"
    assert pair.chosen == "<|im_start|>assistant\n🙂 Hello<|im_end|>\n"
    assert extract_mask_spans(pair.chosen, pair.chosen_mask) == ["🙂 Hello<|im_end|>"]
    assert extract_mask_spans(pair.rejected, pair.rejected_mask) == ["No<|im_end|>"]
    assert pair.is_trainable


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_random_pairs_match_brute_force(frame, turns_per_part):
    rng, pairs = random.Random(0), {}
    for pair_id in range(80):
        chosen = [
            (rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(9)
        ]
        rejected = [
            (role, text if rng.random() < 0.8 else "c") for role, text in chosen
        ]
        lengths = rng.randint(1, 9), rng.randint(0, 9)
        pairs[pair_id] = {
            "chosen": chosen[: lengths[0]],
            "rejected": rejected[: lengths[1]],
        }
    rows = [
        (pair_id, side, turn, *message)
        for pair_id, sides in pairs.items()
        for side, messages in sides.items()
        for turn, message in enumerate(messages)
    ]
    rng.shuffle(rows)
    formatted_rows = (
        format_preferences(frame(rows, TURN_SCHEMA), PLAIN_TEMPLATE, turns_per_part)
        .sort("part")
        .collect()
    )

    def render_messages(messages: list) -> str:
        return "".join(f"{role}:{text}; " for role, text in messages)

    for pair_id, sides in pairs.items():
        parts, prompt = [
            r for r in formatted_rows if r.pair_id == pair_id
        ], commonprefix([*sides.values()])
        assert "".join(part.prompt for part in parts) == render_messages(prompt)
        for side, messages in sides.items():
            completion = messages[len(prompt) :]
            assert "".join(part[side] for part in parts) == render_messages(completion)
            mask_spans = [
                text
                for part in parts
                for text in extract_mask_spans(part[side], part[f"{side}_mask"])
            ]
            assert mask_spans == [
                f"{text};" for role, text in completion if role == "assistant"
            ]


def test_handles_edge_case_rows(frame):
    long_text = "x" * 2_000_000
    shared_turns = [
        (None, None, None),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    rows = [
        (1, side, *turn) for side in ("chosen", "rejected") for turn in shared_turns
    ]
    rows += [
        (2, "chosen", 0, "assistant", long_text),
        (None, "chosen", 0, "user", "lost"),
    ]
    rows += [(3, None, 0, "user", "lost")]
    formatted_df = format_preferences(
        with_conflicting_columns(frame(rows, TURN_SCHEMA)), PLAIN_TEMPLATE
    )
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()
    assert_rows(
        formatted_df.select("pair_id", "prompt", "chosen", "rejected", "is_trainable"),
        [
            (1, "unknown:; user:a; user:b; ", "", "", False),
            (2, "", f"assistant:{long_text}; ", "", False),
        ],
    )


def test_handles_empty_table(frame):
    assert format_preferences(frame([], TURN_SCHEMA)).count() == 0
