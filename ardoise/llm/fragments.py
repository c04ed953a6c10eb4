"""Executor-side logic for ``repeats``: split texts into fragments and scan shards for repeats."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from ardoise.llm.batches import Batches, rows_to_batch, rows_in, split_batches
from ardoise.llm.columns import KEY_TYPE
from ardoise.llm.suffix_array import RollingHash, Subtree, find_maximal_repeats

_ANCHORS_PER_WINDOW = 5
_WINDOW_BATCH_SIZE = 2**16
# Small shards are pooled into one suffix array until they total this many fragments.
_FRAGMENT_BATCH_SIZE = 128
FRAGMENT_SCHEMA = f"key {KEY_TYPE}, anchor long, start long, length long, uses long"
MATCH_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "digest", "start", "length")),
        ("repeat_id", pa.binary()),
        ("occurrences", pa.int64()),
        ("confirmed", pa.bool_()),
        ("is_split", pa.bool_()),
    ]
)

# Maps each distinct fragment's bytes to its occurrence count per (doc_id, digest, start) location.
_FragmentOccurrences = dict[bytes, dict[tuple, int]]


class RepeatSearchConfig(NamedTuple):
    """Match criteria, and whether to list every occurrence or only the covered spans."""

    min_bytes: int
    listing: bool = False
    across_documents: bool = False

    @property
    def holder(self) -> list[str]:
        """Return the key columns on which two occurrences must differ to count as a repeat."""
        return (
            ["doc_id", "digest"]
            if self.across_documents
            else ["doc_id", "digest", "start"]
        )


def list_fragments(min_bytes: int, batches: Batches) -> Batches:
    hasher = RollingHash()
    for batch in split_batches(batches, "data", 2**22):
        rows, fragments = [], []
        for row, text in enumerate(batch["data"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for offset in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
                chunk = data[offset : offset + _WINDOW_BATCH_SIZE + min_bytes - 1]
                anchors, starts, lengths, uses = _extract_fragments(
                    chunk, min_bytes, hasher
                )
                rows.append(np.full(len(starts), row))
                fragments.append(
                    (anchors.view(np.int64), offset + starts, lengths, uses)
                )
        columns = [
            batch["key"].take(np.concatenate(rows)),
            *map(np.concatenate, zip(*fragments)),
        ]
        yield pa.record_batch(columns, ["key", "anchor", "start", "length", "uses"])


def _extract_fragments(
    data: np.ndarray, min_bytes: int, hasher: RollingHash
) -> tuple[np.ndarray, ...]:
    """Return each fragment's anchor (minimizer hash), start, length and anchor count, capped at 2."""
    width = max(1, min_bytes // _ANCHORS_PER_WINDOW)
    hashes = minimizers = hasher(data, width)
    span, hashes_per_window = 1, min_bytes - width + 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    edges = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    if np.diff(edges).max() > min_bytes:
        split_points = (
            np.arange(low, high, min_bytes) for low, high in zip(edges, edges[1:])
        )
        edges = np.concatenate([*split_points, edges[-1:]])
    starts, ends = edges[:-1], edges[1:]
    # Two windows in the same fragment can only be equal if its anchor occurs more than once in it.
    anchors = minimizers[starts]
    low_hashes = np.sort(hashes[hashes <= anchors.max()])
    uses = np.minimum(
        low_hashes.searchsorted(anchors, "right") - low_hashes.searchsorted(anchors), 2
    )
    return anchors, starts, ends - starts + min_bytes - 1, uses


def scan_shards(search: RepeatSearchConfig, batches: Batches) -> Batches:
    hasher = RollingHash()
    matches = (
        (*row, is_split)
        for fragments, is_split in _pool_shards(batches)
        for row in _scan_pool(fragments, is_split, search, hasher)
    )
    for rows in batched(matches, 2**15):
        yield rows_to_batch(rows, MATCH_SCHEMA)


def _pool_shards(batches: Batches) -> Iterator[tuple[_FragmentOccurrences, bool]]:
    """Yield the fragments of complete shards, flagged if they are one shard of a split anchor.

    Fragments with different anchors share no windows, so pooling them does not affect the result.
    """
    fragments = chain.from_iterable(map(rows_in, batches))
    pool, pool_size = defaultdict(dict), 0
    for (_, _, is_split), shard in groupby(fragments, itemgetter(0, 1, 2)):
        occurrences = defaultdict(dict) if is_split else pool
        for fragment in shard:
            location_counts = occurrences[fragment[3]]
            location = fragment[4:]
            location_counts[location] = location_counts.get(location, 0) + 1
            pool_size += not is_split
        if is_split:
            yield occurrences, True
        elif pool_size >= _FRAGMENT_BATCH_SIZE:
            yield pool, False
            pool, pool_size = defaultdict(dict), 0
    if pool:
        yield pool, False


def _scan_pool(
    fragments: _FragmentOccurrences,
    is_split: bool,
    search: RepeatSearchConfig,
    hasher: RollingHash,
) -> Iterator[tuple]:
    if is_split:
        yield from _count_shard_windows(fragments, search)
        if search.listing:
            # Repeat groups built from this shard would miss the occurrences in sibling shards.
            return

    # Two copies of a fragment are enough to find all its repeats, so the second copy is weighted
    # to represent the remaining occurrences.
    strings, locations, weights = [], [], []
    for data, location_counts in fragments.items():
        first, *others = location_counts
        for group, weight in ([first], 1), (
            others or [first],
            sum(location_counts.values()) - 1,
        ):
            if weight:
                strings.append(data)
                locations.append(group)
                weights.append(weight)

    subtrees = find_maximal_repeats(strings, search.min_bytes, hasher)
    if search.across_documents:
        subtrees = _filter_cross_document_repeats(subtrees, locations)
    if search.listing:
        repeats = _list_occurrences(strings, subtrees)
    else:
        repeats = _find_covered_runs(strings, subtrees, weights, search.min_bytes)
    for string_id, offset, length, repeat_id, occurrences in repeats:
        # Avoid double counting: a split anchor's window counts already include these occurrences.
        count = 0 if is_split else occurrences
        for doc_id, digest, start in locations[string_id]:
            yield doc_id, digest, start + offset, length, repeat_id, count, True


def _count_shard_windows(
    fragments: _FragmentOccurrences, search: RepeatSearchConfig
) -> Iterator[tuple]:
    """Yield a shard's windows by digest, with their occurrence counts within the shard.

    Unless ``search.listing`` is set, only the locations for a window's first ``search.holder`` key
    are emitted. If the window has a second key, the shard's own scan marks all its locations.
    """
    width = search.min_bytes
    key_length = 0 if search.listing else len(search.holder)
    counts, first_keys, windows = Counter(), {}, []
    for data, location_counts in fragments.items():
        locations_by_key = defaultdict(list)
        total = sum(location_counts.values())
        for location in location_counts:
            locations_by_key[location[:key_length]].append(location)
        first_key = next(iter(locations_by_key))
        for offset in range(len(data) - width + 1):
            window_hash = xxh3_128_digest(data[offset : offset + width])
            counts[window_hash] += total
            if locations := locations_by_key.get(
                first_keys.setdefault(window_hash, first_key)
            ):
                windows.append((window_hash, offset, locations))
    for window_hash, offset, locations in windows:
        for doc_id, digest, start in locations:
            yield doc_id, digest, start + offset, width, window_hash, counts.pop(
                window_hash, 0
            ), False


def _filter_cross_document_repeats(
    subtrees: Iterable[Subtree], locations: list[list]
) -> Iterator[Subtree]:
    """Filter the subtrees to repeats that occur in more than one document."""
    # The (doc_id, digest) key of each string, or None if it occurs in multiple documents.
    doc_keys = [
        (
            group[0][:2]
            if all(location[:2] == group[0][:2] for location in group)
            else None
        )
        for group in locations
    ]
    for suffixes, repeats in subtrees:
        suffix_docs = [doc_keys[string_id] for string_id, _ in suffixes]
        changes = [
            0,
            *accumulate(
                prev != curr or not prev for prev, curr in pairwise(suffix_docs)
            ),
        ]
        shared = [
            (n, low, high)
            for n, low, high in repeats
            if changes[high - 1] > changes[low]
        ]
        if shared:
            yield Subtree(suffixes, shared)


def _list_occurrences(
    strings: list[bytes], subtrees: Iterable[Subtree]
) -> Iterator[tuple]:
    for suffixes, repeats in subtrees:
        for length, low, high in repeats:
            string_id, offset = suffixes[low]
            repeat_id = xxh3_128_digest(strings[string_id][offset : offset + length])
            yield from (
                (*suffix, length, repeat_id, 0) for suffix in suffixes[low:high]
            )


def _find_covered_runs(
    strings: list[bytes],
    subtrees: Iterable[Subtree],
    weights: list[int],
    min_bytes: int,
) -> Iterator[tuple]:
    """Yield the span covered by repeats in each fragment: at most one, as all its windows overlap.

    Each span carries the repeat group of its first window, which is the widest suffix array
    interval containing that suffix.
    """
    starts: dict[int, tuple[int, int]] = {}
    ends: dict[int, int] = {}
    for suffixes, repeats in subtrees:
        max_lengths = [0] * len(suffixes)
        group_sizes = [0] * len(suffixes)
        for length, low, high in reversed(repeats):
            max_lengths[low:high] = [length] * (high - low)
            if not group_sizes[low]:
                size = sum(weights[string_id] for string_id, _ in suffixes[low:high])
                group_sizes[low:high] = [size] * (high - low)
        for (string_id, offset), length, size in zip(
            suffixes, max_lengths, group_sizes
        ):
            if length:
                starts[string_id] = min(
                    starts.get(string_id, (offset, size)), (offset, size)
                )
                ends[string_id] = max(ends.get(string_id, 0), offset + length)
    for string_id, (start, size) in starts.items():
        window_hash = xxh3_128_digest(strings[string_id][start : start + min_bytes])
        yield string_id, start, ends[string_id] - start, window_hash, size
