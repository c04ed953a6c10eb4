"""Render chat logs as training text, deduplicating cumulative snapshots.

A service that logs the full conversation on every request stores each prefix as a separate
conversation. To detect these, a rolling hash is computed over the turns. A conversation whose final
hash matches an intermediate hash of another is a snapshot and is removed with an anti-join.
Deduplication uses only digests; the text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.llm.columns import let
from ardoise.operators.core import blocks
from ardoise.operators.core.joins import skew_join
from ardoise.sources.scratch import materialize

_MAX_TURN = 2**63 - 1
_TURN_COLUMNS = ["conv_id", "turn", "digest"]
# The rolling hash is _LANES running sums, each over _LANE_DIGITS hex digits of a per-turn SHA-256.
_LANES, _LANE_DIGITS = 3, 15


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.start), self._escaped(F.translate(role, "\n", " ")), F.lit("\n")
        )

    def body(self, text: Column) -> Column:
        return F.concat(self._escaped(text), F.lit(self.end))

    def _escaped(self, text: Column) -> Column:
        """Insert a space after the first character of embedded markers to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one; duplicates keep the lowest ID.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers are used
    only for ordering. The result has ``conv_id``, ``n_turns``, ``n_copies``, the rendered ``text``
    and ``loss_spans``: the character ranges (``start``, ``end``) of the trained role's messages,
    including the end marker. A conversation with more than ``part_turns`` turns is split across
    rows with a zero-based ``part`` index, so it is never aggregated into a single row.

    A null role or text is treated as empty. Duplicate rows count once. Distinct rows that share a
    turn number are all kept, ordered by digest, and null turn numbers sort last. Rows with a null
    ``conv_id`` are dropped. Extra columns are ignored, and empty input produces an empty result.
    """
    if part_turns < 1:
        raise ValueError(f"part_turns must be positive, not {part_turns}")
    turns = _clean_turns(turns)
    distinct_turns = materialize(turns.select(*_TURN_COLUMNS).distinct())
    # Use a numeric digest prefix as a tiebreaker so rows sharing a turn number can span blocks.
    distinct_turns = distinct_turns.withColumn(
        "tie", _hash_lane_to_decimal(F.hex("digest"), lane=0)
    )
    numbered_turns = materialize(
        blocks.scan(
            blocks.assign_blocks_by_sampling(
                distinct_turns, ["conv_id"], ["turn", "tie"]
            ),
            ["conv_id"],
            ["turn", "digest"],
            position=blocks.row_number(),
            n_turns=blocks.key_sum(F.lit(1)),
        )
    )
    part = F.expr(f"(position - 1) div {part_turns} AS part")
    overflow_turns = materialize(
        numbered_turns.select(*_TURN_COLUMNS, part).where("part > 0")
    )
    parts = (
        skew_join(turns, overflow_turns, _TURN_COLUMNS, "left", by=["role"])
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct("turn", "digest", "role", "text"))
            ).alias("turns")
        )
    )
    retained_parts = _find_maximal_conversations(numbered_turns).withColumn(
        "part", F.explode(F.expr(f"sequence(0L, (n_turns - 1) div {part_turns})"))
    )
    return (
        parts.join(retained_parts, ["conv_id", "part"])
        .select(
            "conv_id",
            "part",
            "n_turns",
            "n_copies",
            _render_conversation(template).alias("rendered"),
        )
        .select("conv_id", "part", "n_turns", "n_copies", "rendered.*")
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "digest"
        ),
    )


def _hash_lane_to_decimal(hex_digits: Column, lane: int) -> Column:
    digits = F.substring(hex_digits, lane * _LANE_DIGITS + 1, _LANE_DIGITS)
    return F.conv(digits, 16, 10).cast("decimal(28)")


def _find_maximal_conversations(numbered_turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` of the distinct non-prefix conversations."""
    turn_hash = F.sha2(
        F.concat("digest", F.col("position").cast("string").cast("binary")), 256
    )
    lanes = {
        f"lane_{i}": blocks.running_sum(_hash_lane_to_decimal(turn_hash, i))
        for i in range(_LANES)
    }
    prefixes = materialize(
        blocks.scan(numbered_turns, ["conv_id"], ["position"], **lanes).select(
            "conv_id", "n_turns", "position", *lanes
        )
    )
    conversations = (
        prefixes.where("position = n_turns")
        .groupBy("n_turns", *lanes)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.where("position < n_turns").select(*lanes).distinct()
    return conversations.join(proper_prefixes, list(lanes), "left_anti").drop(*lanes)


def _render_conversation(template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.struct(
            template.header(turn["role"]).alias("header"),
            template.body(turn["text"]).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        extended_spans = F.concat(acc["spans"], F.array(span))
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    def build_output(rendered_turns: Column) -> Column:
        lines = F.transform(
            rendered_turns, lambda x: F.concat(x["header"], x["body"], F.lit("\n"))
        )
        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.struct(
            F.concat_ws("", lines).alias("text"),
            F.aggregate(rendered_turns, initial, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
        )

    return let(F.transform("turns", render_turn), build_output)
