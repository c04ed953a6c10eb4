import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ardoise.llm import jobs
from ardoise.llm.packing import pack_documents, build_training_sequences
from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    edge_case_texts,
    make_prose,
    collect_records,
    with_colliding_columns,
)


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def validate_sequences(pieces):
    """Return the sequences, asserting that each is contiguous, fits its tier and is in one step."""
    sequences = list(group_pieces(pieces, "sequence_id", "offset").values())
    for sequence in sequences:
        ends = np.cumsum([piece["length"] for piece in sequence])
        assert [piece["offset"] for piece in sequence] == [0, *ends[:-1]]
        assert ends[-1] <= sequence[0]["tier"]
        assert len({(piece["tier"], piece["step_id"]) for piece in sequence}) == 1
    return sequences


def test_edge_case_rows_round_trip(spark):
    pieces = collect_records(
        pack_documents(
            with_colliding_columns(make_documents_df(spark, edge_case_texts()))
        ).coalesce(1)
    )
    validate_sequences(pieces)
    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    tokenized_docs = [
        (doc_id, [*reference_token_ids(text), 0]) for doc_id, text in edge_case_texts()
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in tokenized_docs
        for pos, token in enumerate(ids)
    )


def test_long_sequences_are_filled_from_shorter_tiers(spark):
    # Including the end token, a text of n repetitions of " a" is n + 1 tokens long.
    sizes = {1: 28, 2: 4, 3: 6, 4: 2, 5: 3, 6: 1}
    df = make_documents_df(
        spark, [(i, " a" * (size - 1)) for i, size in sizes.items()], partitions=1
    )
    pieces = collect_records(pack_documents(df, tiers=(4, 8, 16), step_tokens=16))
    assert sorted(
        (
            sequence[0]["tier"],
            [(piece["doc_id"], piece["length"]) for piece in sequence],
        )
        for sequence in validate_sequences(pieces)
    ) == [
        (4, [(5, 3), (6, 1)]),
        (8, [(3, 6), (4, 2)]),
        (16, [(1, 12), (2, 4)]),
        (16, [(1, 16)]),
    ]


def brute_force_pack(sizes, tiers):
    """Return sequences as (tier, pieces), scanning all pending pieces for each placement."""
    sequences, pending, max_tier = [], [], max(tiers)
    for doc_id, size in enumerate(sizes):
        n_full = (size - 1) // max_tier
        sequences += [
            (max_tier, [(doc_id, i * max_tier, max_tier)]) for i in range(n_full)
        ]
        pending.append((doc_id, n_full * max_tier, size - n_full * max_tier))
    while pending:
        tier = remaining = min(
            tier for tier in tiers if all(piece[2] <= tier for piece in pending)
        )
        sequences.append((tier, pieces := []))
        while remaining and pending:
            if candidates := [
                piece for piece in reversed(pending) if piece[2] <= remaining
            ]:
                pieces.append(max(candidates, key=lambda piece: piece[2]))
                pending.remove(pieces[-1])
            else:
                pending.remove(shortest := min(pending, key=lambda piece: piece[2]))
                pieces.append((*shortest[:2], remaining))
                pending.append(
                    (shortest[0], shortest[1] + remaining, shortest[2] - remaining)
                )
            remaining -= pieces[-1][2]
    return sequences


def test_packing_matches_brute_force(spark):
    sizes = (
        np.random.default_rng(1)
        .choice([3, 3, 3, 3, 5, 7, 11, 16, 23, 41], 150)
        .tolist()
    )
    df = make_documents_df(
        spark, [(i, " a" * (size - 1)) for i, size in enumerate(sizes)], partitions=1
    )
    pieces = collect_records(
        pack_documents(df.sortWithinPartitions("doc_id"), tiers=(4, 8, 16))
    )
    assert sorted(
        (
            sequence[0]["tier"],
            [(piece["doc_id"], piece["start"], piece["length"]) for piece in sequence],
        )
        for sequence in validate_sequences(pieces)
    ) == sorted(brute_force_pack(sizes, (4, 8, 16)))


def test_steps_have_equal_token_counts_and_balanced_attention_costs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    df = make_documents_df(
        session,
        [(i, make_prose(i, 5 + i * 37 % 300)) for i in range(900)],
        partitions=1,
    )
    costs_by_step = defaultdict(list)
    for sequence in validate_sequences(collect_records(pack_documents(df))):
        cost = sum(piece["length"] ** 2 for piece in sequence)
        costs_by_step[sequence[0]["step_id"], sequence[0]["tier"]].append(cost)
    partial_steps = Counter(
        tier for (_, tier), costs in costs_by_step.items() if tier * len(costs) != 8192
    )
    assert all(count == 1 for count in partial_steps.values())
    straggler_cost = sum(max(costs) * len(costs) for costs in costs_by_step.values())
    assert sum(map(sum, costs_by_step.values())) / straggler_cost > 0.95


def test_training_sequences_concatenate_and_pad_pieces(spark):
    df = with_colliding_columns(
        make_documents_df(spark, edge_case_texts(), partitions=1)
    )
    pieces_by_sequence = group_pieces(
        collect_records(pack_documents(df, end_id=7)), "sequence_id", "offset"
    )
    sequences = collect_records(build_training_sequences(df, end_id=7))
    assert sorted(sequence["sequence_id"] for sequence in sequences) == sorted(
        pieces_by_sequence
    )
    for sequence in sequences:
        pieces = pieces_by_sequence[sequence["sequence_id"]]
        ids = np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4").tolist()
        assert sequence["input_ids"] == ids + [7] * (pieces[0]["tier"] - len(ids))
        assert (sequence["n_tokens"], sequence["step_id"]) == (
            len(ids),
            pieces[0]["step_id"],
        )
        assert sequence["piece_ends"] == [
            piece["offset"] + piece["length"] for piece in pieces
        ]
        assert sequence["doc_ids"] == [piece["doc_id"] for piece in pieces]


def test_empty_table_and_invalid_tiers(spark):
    assert build_training_sequences(make_documents_df(spark, [])).collect() == []
    assert pack_documents(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        pack_documents(make_documents_df(spark, []), tiers=(1000,))


def test_job_packs_every_token_once_with_little_padding(spark, sample_dir):
    pieces = collect_records(jobs.packed_sequences(spark, sample_dir))
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for row in jobs.read_table(spark, sample_dir, "documents").collect():
        ids = np.array([*reference_token_ids(row.text), 0], "<u4")
        pos = 0
        for piece in pieces_by_doc[row.doc_id]:
            assert (piece["start"], piece["doc_tokens"]) == (pos, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                ids[pos : pos + piece["length"]].tobytes()
            )
            pos += piece["length"]
        assert pos == len(ids)
    capacity = sum(sequence[0]["tier"] for sequence in validate_sequences(pieces))
    assert sum(piece["length"] for piece in pieces) / capacity > 0.998
