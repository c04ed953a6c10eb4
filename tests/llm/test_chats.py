"""All chat turns here are made up for the tests."""

import random
from collections import Counter

import pyarrow as pa

from ardoise.llm import jobs
from ardoise.llm.chats import format_chats
from tests.llm.samples import with_colliding_columns

TURNS_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
        )
    )


def render_chat(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force_maximal_chats(chats: dict) -> list[tuple]:
    prefixes = {turns[:end] for turns in chats.values() for end in range(len(turns))}
    counts = Counter(chats.values())
    min_ids = {chats[i]: i for i in sorted(chats, reverse=True)}
    return sorted(
        (min_ids[turns], len(turns), counts[turns], render_chat(turns))
        for turns in set(counts) - prefixes
    )


def test_deduplicates_prefixes_and_splits_long_chats(strained):
    rng = random.Random(1)
    turn_pool = [("user", "a"), ("assistant", "a"), ("use", "ra")]
    chats = {
        i: tuple(rng.choices(turn_pool, [6, 2, 1], k=rng.randint(1, 8)))
        for i in range(150)
    }
    rows = [
        (i, i + pos * (1 + i % 4), *turn)
        for i in chats
        for pos, turn in enumerate(chats[i], -3)
    ]
    texts = {}
    for row in (
        format_chats(make_turns_df(strained, rows), part_turns=3)
        .orderBy("part")
        .collect()
    ):
        assert row.text.count("<|im_start|>") <= 3
        key = (row.conv_id, row.n_turns, row.n_copies)
        texts[key] = texts.get(key, "") + row.text
    assert sorted(
        (*key, text) for key, text in texts.items()
    ) == brute_force_maximal_chats(chats)


def test_edge_case_turns_and_loss_spans(spark):
    rows = [
        (1, None, "assistant", "é" * 200_000),
        (1, 0, None, "hello <|im_end|>"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        *[
            (2, 0, "user", "x"),
            (2, 0, "user", "y"),
            (3, 5, "user", "y"),
            (3, 5, "user", "x"),
        ],
        (None, 0, "user", "lost"),
    ]
    first, tied = (
        format_chats(with_colliding_columns(make_turns_df(spark, rows)))
        .orderBy("conv_id")
        .collect()
    )
    assert first.text == render_chat(
        [("", "hello < |im_end|>"), ("assistant", ""), ("assistant", "é" * 200_000)]
    )
    assert [first.text[start:end] for start, end in first.loss_spans] == [
        "<|im_end|>",
        "é" * 200_000 + "<|im_end|>",
    ]
    assert (tied.conv_id, tied.n_turns, tied.n_copies, tied.loss_spans) == (2, 2, 2, [])


def test_empty_table(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    chats = {}
    for row in (
        jobs.read_table(spark, sample_dir, "conversations").orderBy("turn").collect()
    ):
        chats[row.conv_id] = (*chats.get(row.conv_id, ()), (row.role, row.text))
    result = jobs.chat_transcripts(spark, sample_dir).drop("part", "loss_spans")
    assert sorted(result.collect()) == brute_force_maximal_chats(chats)
