"""Hierarchical multi-length packing of documents into training sequences.

Each task processes its documents in pools of a few million tokens:

1. *Route.* Assign each document to the shortest context size (tier) that fits it. If it exceeds
   every tier, first split off full windows of the longest tier.
2. *Pack.* Pack tiers from longest to shortest, largest piece first.
3. *Fill.* Fill a window's remaining space with the largest pending pieces that fit, taken from
   shorter tiers. If none fits, split the shortest piece, so only a pool's last window is padded.
4. *Balance.* Group windows of the same tier and similar attention cost into a training step to
   avoid straggler devices. All steps hold the same number of tokens.

No shuffle is needed and each text is encoded once. Documents stay close to their input neighbours,
so any upstream mixing or shuffling carries over into the steps. Pass the documents as a persisted
table so that a retried task reads them in the same order and produces the same packing.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, batched, chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ardoise.llm.batches import Batches, rows_to_batch, split_batches
from ardoise.llm.columns import text_bytes
from ardoise.llm.encoder import BATCH_BYTES, Encoder, broadcast_encoder
from ardoise.llm.workers import PerWorker

TIERS = (256, 512, 1024)
STEP_TOKENS = 8192

_PIECES_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")),
        *((name, pa.int64()) for name in ("sequence_id", "offset", "tier", "step_id")),
        ("ids", pa.binary()),
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("sequence_id", "step_id", "tier", "n_tokens")
        ),
        ("input_ids", pa.list_(pa.int32())),
        ("piece_ends", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
    ]
)
# Sequence and step ids hold the partition id in the high bits and a local counter in the low bits.
_COUNTER_BITS = 32


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def size(self) -> int:
        return len(self.ids)

    def cut(self, index: int) -> tuple["_Piece", "_Piece"]:
        remainder = self._replace(start=self.start + index, ids=self.ids[index:])
        return self._replace(ids=self.ids[:index]), remainder


_Window = list[_Piece]


class _PlacedWindow(NamedTuple):
    sequence_id: int
    step_id: int
    tier: int
    window: _Window


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    *,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack into sequences. Return one row per piece:

    * ``doc_id``, ``doc_tokens``, and the piece's ``start`` and ``length`` within the document,
    * ``sequence_id``, the piece's ``offset`` in that sequence, and the context size ``tier``,
    * ``step_id``, shared by ``step_tokens / tier`` sequences (one step per tier and partition may
      have fewer),
    * ``ids``, the token ids as little-endian unsigned 32-bit integers.

    Every token belongs to exactly one piece. Sequence and step ids are unique but not consecutive,
    and which documents are packed together depends on the input partitioning. A null or empty text
    yields only ``end_id``. A very long text is encoded by a single task and fills complete
    sequences, apart from its remainder. Among pending pieces of equal length, the later one is
    placed first. Null ids and duplicate rows are packed like any other row, extra columns are
    ignored, and empty input produces an empty result.
    """
    return _run_packing(
        documents, tokenizer, tiers, step_tokens, end_id, _to_piece_rows, _PIECES_SCHEMA
    )


def build_training_sequences(
    documents: DataFrame,
    tokenizer: str | None = None,
    *,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Pack documents as in ``pack_documents``, but return one training-ready row per sequence:

    * ``sequence_id``, ``step_id`` and ``tier``,
    * ``input_ids``: ``n_tokens`` token ids, padded with ``end_id`` to length ``tier``,
    * ``piece_ends``: the offsets that attention must not cross, and the pieces' ``doc_ids``.

    Edge cases are handled as in ``pack_documents``.
    """
    to_rows = partial(_to_sequence_row, end_id)
    return _run_packing(
        documents, tokenizer, tiers, step_tokens, end_id, to_rows, _SEQUENCES_SCHEMA
    )


def _run_packing(
    documents: DataFrame,
    tokenizer: str | None,
    tiers: Sequence[int],
    step_tokens: int,
    end_id: int,
    to_rows: Callable[[_PlacedWindow], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    tiers = sorted(set(tiers))
    if (
        not tiers
        or tiers[0] < 1
        or any(step_tokens % tier for tier in tiers)
        or step_tokens < 1
    ):
        raise ValueError("tiers must be positive and step_tokens a multiple of each")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        text_bytes().alias("data"),
        F.spark_partition_id().alias("partition"),
    )

    def pack_batches(batches: Batches) -> Batches:
        placed_windows = _pack_partition(encoder, tiers, step_tokens, end_id, batches)
        for rows in batched(chain.from_iterable(map(to_rows, placed_windows)), 1024):
            yield rows_to_batch(rows, schema)

    return texts.mapInArrow(pack_batches, from_arrow_schema(schema))


def _pack_partition(
    encoder: PerWorker[Encoder],
    tiers: list[int],
    step_tokens: int,
    end_id: int,
    batches: Batches,
) -> Iterator[_PlacedWindow]:
    pools = split_batches(batches, "data", BATCH_BYTES)
    if (first_pool := next(pools, None)) is None:
        return
    packed_pools = (
        _pack_pool(_encode_pool(pool, encoder.get(), end_id), tiers)
        for pool in chain([first_pool], pools)
    )
    base_id = first_pool["partition"][0].as_py() << _COUNTER_BITS
    sequence_ids = count(base_id)
    for step_id, (tier, step) in enumerate(
        _group_into_steps(packed_pools, tiers, step_tokens), base_id
    ):
        for window in step:
            yield _PlacedWindow(next(sequence_ids), step_id, tier, window)


def _encode_pool(
    pool: pa.RecordBatch, encoder: Encoder, end_id: int
) -> Iterator[_Piece]:
    end_token = np.array([end_id], np.uint32)
    for doc_id, ids in zip(
        pool["doc_id"].to_pylist(), encoder.encode(pool["data"]).by_text()
    ):
        yield _Piece(
            doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token], dtype="<u4")
        )


def _pack_pool(
    documents: Iterable[_Piece], tiers: list[int]
) -> dict[int, list[_Window]]:
    """Pack one pool of documents into windows, grouped by tier."""
    windows: dict[int, list[_Window]] = {tier: [] for tier in tiers}
    pending: list[_Piece] = []
    for piece in documents:
        while piece.size() > tiers[-1]:
            full_piece, piece = piece.cut(tiers[-1])
            windows[tiers[-1]].append([full_piece])
        pending.append(piece)
    # Sorting by size makes each tier's pieces contiguous, with shorter tiers first.
    pending.sort(key=_Piece.size)
    while pending:
        tier = tiers[bisect_left(tiers, pending[-1].size())]
        windows[tier].append(_fill_window(tier, pending))
    return windows


def _fill_window(capacity: int, pending: list[_Piece]) -> _Window:
    window = []
    while capacity and pending:
        if num_fitting := bisect_right(pending, capacity, key=_Piece.size):
            piece = pending.pop(num_fitting - 1)
        else:
            piece, remainder = pending.pop(0).cut(capacity)
            insort(pending, remainder, key=_Piece.size)
        window.append(piece)
        capacity -= piece.size()
    return window


def _attention_cost(window: _Window) -> int:
    return sum(piece.size() ** 2 for piece in window)


def _group_into_steps(
    pools: Iterable[dict[int, list[_Window]]], tiers: list[int], step_tokens: int
) -> Iterator[tuple[int, list[_Window]]]:
    """Yield (tier, windows) for each step. Leftover windows carry over to the next pool."""
    carryover: dict[int, list[_Window]] = {tier: [] for tier in tiers}
    rng = np.random.default_rng(0)
    for pool in pools:
        steps = []
        for tier, windows in pool.items():
            by_cost, step_size = (
                sorted(carryover[tier] + windows, key=_attention_cost),
                step_tokens // tier,
            )
            num_leftover = len(by_cost) % step_size
            carryover[tier] = by_cost[:num_leftover]
            steps += [
                (tier, by_cost[i : i + step_size])
                for i in range(num_leftover, len(by_cost), step_size)
            ]
        # Shuffle the steps, or every pool would run from short documents to long ones.
        yield from (steps[i] for i in rng.permutation(len(steps)))
    yield from ((tier, windows) for tier, windows in carryover.items() if windows)


def _to_piece_rows(placed: _PlacedWindow) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in placed.window:
        placement = (placed.sequence_id, offset, placed.tier, placed.step_id)
        yield doc_id, start, len(ids), doc_tokens, *placement, ids.tobytes()
        offset += len(ids)


def _to_sequence_row(pad_id: int, placed: _PlacedWindow) -> Iterator[tuple]:
    sequence_id, step_id, tier, window = placed
    piece_ends = list(accumulate(map(_Piece.size, window)))
    input_ids = np.full(tier, pad_id, np.int32)
    input_ids[: piece_ends[-1]] = np.concatenate([piece.ids for piece in window])
    yield sequence_id, step_id, tier, piece_ends[-1], input_ids, piece_ends, [
        piece.doc_id for piece in window
    ]
