"""Format preference pairs of chosen and rejected conversations using only DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

CHOSEN, REJECTED = SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are rendered and which roles are trained on. Defaults to ChatML.

    A turn is rendered as `before_role`, role, `after_role`, text, `end_of_turn`, `between_turns`.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = lit(self.end_of_turn + self.between_turns)
        rendered = transform(
            turns, lambda turn: concat(self._head(turn), turn["text"], suffix)
        )
        return array_join(rendered, "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the character spans of the rendered `turns` to train on.

        Each span covers a turn's text and its end-of-turn marker.
        """

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._head(turn))
            end = start + length(turn["text"]) + len(self.end_of_turn)
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), appended).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.between_turns)).alias("length"), spans.alias("spans")
            )

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        return aggregate(turns, initial, add_turn, lambda acc: acc["spans"])

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Split each pair into its common prompt and two completions with their loss masks.

    `turns` has `pair_id`, `side` (`chosen` or `rejected`), `turn`, `role` and `text`; both sides
    use the same turn numbering. Their longest common prefix of turns is rendered once, as `prompt`,
    and the remaining turns as `chosen` and `rejected`. `chosen_mask` and `rejected_mask` list the
    spans (`start`, `end`, as 0-based character offsets) to train on; everything else is masked. The
    output also has the turn counts of the three texts, and `is_trainable`, which is true when both
    masks are non-empty.

    A pair normally produces one row with `part` 0. Very long pairs are split into consecutive parts
    of `turns_per_part` turn numbers, whose texts can be concatenated, so that no task has to hold
    the whole pair.

    Rows are deduplicated. Turns with the same number are ordered by role, then text, and null turn
    numbers sort first. A null role becomes `unknown` and a null text becomes empty. Rows with a
    null `pair_id` or an invalid side are dropped. Identical sides produce empty completions, and a
    missing side produces an empty prompt. An empty input produces an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    messages = turns.filter(
        col("pair_id").isNotNull() & col("side").isin(*SIDES)
    ).select(
        "pair_id",
        greatest(expr(f"turn div {turns_per_part}"), lit(0)).alias("part"),
        "side",
        struct(
            "turn",
            coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
            coalesce("text", lit("")).alias("text"),
        ).alias("message"),
    )
    parts = _reset_common_after_divergence(_compute_common_prefixes(messages), messages)

    prefix_length = col("common")
    prompt = F.slice(CHOSEN, 1, prefix_length)
    completions = {
        side: F.slice(side, prefix_length + 1, size(side) - prefix_length)
        for side in SIDES
    }
    formatted = parts.select(
        "pair_id",
        "part",
        template.render(prompt).alias("prompt"),
        *[template.render(completions[side]).alias(side) for side in SIDES],
        *[
            template.loss_mask(completions[side]).alias(f"{side}_mask")
            for side in SIDES
        ],
        prefix_length.alias("prompt_turns"),
        *[(size(side) - prefix_length).alias(f"{side}_turns") for side in SIDES],
    )
    has_targets = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return formatted.withColumn("is_trainable", has_targets)


def _compute_common_prefixes(messages: DataFrame) -> DataFrame:
    """Collect both sides of each part into arrays, with their common prefix length as `common`."""
    parts = messages.groupBy("pair_id", "part").agg(
        *[
            sort_array(collect_set(when(col("side") == side, col("message")))).alias(
                side
            )
            for side in SIDES
        ]
    )
    turn_matches = array_append(
        zip_with(CHOSEN, REJECTED, lambda a, b: a.eqNullSafe(b)), False
    )
    return parts.withColumn(
        "common", (array_position(turn_matches, False) - 1).cast("int")
    )


def _reset_common_after_divergence(parts: DataFrame, messages: DataFrame) -> DataFrame:
    """Set `common` to 0 in every part after the first one in which a pair's sides diverge."""
    multipart_ids = messages.filter("part > 0").select("pair_id")
    if multipart_ids.isEmpty():
        return parts
    multipart_messages = join_lookup(
        messages, materialize(multipart_ids.distinct()), "pair_id", "semi"
    )
    has_diverged = col("common") < greatest(*map(size, SIDES))
    divergences = (
        _compute_common_prefixes(multipart_messages)
        .filter(has_diverged)
        .groupBy("pair_id")
        .agg(F.min("part").alias("fork"))
    )
    joined = join_lookup(
        parts, materialize(divergences), "pair_id", "left", spread_by="part"
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("common"))
    return joined.withColumn("common", prefix_length)
