"""Find maximal repeats in a bounded set of strings using an enhanced suffix array.

Each ``repeats`` task runs this on one shard of the corpus.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15

# Sentinel for the preceding byte, used at the start of a string or when preceding bytes differ.
_LEFT_DIVERSE = -1


class RollingHash:
    """Vectorized hash of all sliding windows of a string. Matches must be checked for collisions."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, data: np.ndarray, width: int) -> np.ndarray:
        if len(data) > len(self._powers):
            self._powers = np.full(
                2 * len(data), _HASH_BASE, np.uint64
            ).cumprod() * np.uint64(_HASH_BASE)
            self._inverses = np.full(
                2 * len(data), pow(_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:-width]) * self._inverses[
            : len(data) - width + 1
        ]


class Subtree(NamedTuple):
    """A contiguous range of the suffix array and the maximal repeats it contains."""

    # (string index, offset) pairs, in lexicographic order of the suffixes.
    suffixes: list[tuple[int, int]]
    # (length, low, high) tuples, innermost first. A repeat occurs at ``suffixes[low:high]``.
    repeats: list[tuple[int, int, int]]


def find_maximal_repeats(
    strings: Sequence[bytes], min_length: int, hasher: RollingHash
) -> Iterator[Subtree]:
    """Yield all maximal repeats of at least ``min_length`` bytes, grouped by subtree.

    A repeat is maximal if extending it in either direction loses an occurrence. Every input string
    must be at least ``min_length`` bytes long.
    """
    for bucket in _bucket_suffixes(strings, min_length, hasher):
        suffixes = sorted(
            (strings[string_id][offset:], string_id, offset)
            for string_id, offset in bucket
        )
        lcp_array = [_common_prefix_length(a[0], b[0]) for a, b in pairwise(suffixes)]
        prev_bytes = [
            strings[string_id][offset - 1] if offset else _LEFT_DIVERSE
            for _, string_id, offset in suffixes
        ]
        repeats = list(_left_diverse_intervals(lcp_array, prev_bytes, min_length))
        yield Subtree([suffix[1:] for suffix in suffixes], repeats)


def _bucket_suffixes(
    strings: Sequence[bytes], prefix_length: int, hasher: RollingHash
) -> Iterator[Iterator]:
    """Bucket suffixes by a hash of their first ``prefix_length`` bytes, ahead of sorting them.

    Singleton buckets contain no repeat, and buckets whose suffixes are all preceded by the same
    byte contain no maximal repeat. Both are skipped, so nearly all buckets are never sorted.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    window_counts = np.array([len(string) - prefix_length + 1 for string in strings])
    string_ids = np.repeat(np.arange(len(strings)), window_counts)
    offsets = (
        np.arange(len(string_ids))
        - (window_counts.cumsum() - window_counts)[string_ids]
    )
    positions = np.arange(len(string_ids)) + string_ids * (prefix_length - 1)

    hashes = hasher(data, prefix_length)[positions]
    order = hashes.argsort()
    hashes = hashes[order]
    prev_bytes = np.where(
        offsets > 0, data[positions - 1].astype(np.int16), _LEFT_DIVERSE
    )[order]
    is_left_diverse = (prev_bytes[1:] != prev_bytes[:-1]) | (
        prev_bytes[1:] == _LEFT_DIVERSE
    )
    candidate_hashes = np.unique(
        hashes[1:][(hashes[1:] == hashes[:-1]) & is_left_diverse]
    )
    for low, high in zip(
        hashes.searchsorted(candidate_hashes),
        hashes.searchsorted(candidate_hashes, "right"),
    ):
        members = order[low:high]
        yield zip(string_ids[members].tolist(), offsets[members].tolist())


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8


def _left_diverse_intervals(
    lcp_array: list[int], prev_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield left-diverse intervals by a stack-based, bottom-up traversal of the LCP interval tree.

    Every longest-common-prefix (LCP) interval is a right-maximal repeat. Each propagates to its
    parent the byte that precedes all of its suffixes; if there is none, it is also left-maximal.
    """
    stack: list[tuple[int, int, int]] = []
    for rank, (lcp, prev_byte) in enumerate(zip([*lcp_array, 0], prev_bytes)):
        low = rank
        while stack and stack[-1][0] >= lcp:
            length, low, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else _LEFT_DIVERSE
            if length > lcp and length >= min_length and prev_byte == _LEFT_DIVERSE:
                yield length, low, rank + 1
        stack.append((lcp, low, prev_byte))
