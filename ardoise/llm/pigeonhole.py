"""Probe planning for Hamming search using the generalised pigeonhole principle.

Split the 64 bits into m partitions and assign each a threshold of at least -1. If the thresholds
sum to ``distance - m + 1``, any two fingerprints within ``distance`` are within the threshold in at
least one partition. This holds for any such allocation, so thresholds can be chosen per
fingerprint: -1 skips a partition where its value is frequent, at the cost of a higher threshold
where it is rare.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np

BITS = 64
# Histograms are built per piece (sub-partition), each at most this many bits wide.
PIECE_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
_PROBE_BATCH_SIZE = 2**18


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest estimated cost, assuming independent bits."""

    def estimate_cost(count: int) -> float:
        width = BITS // count
        thresholds = ((distance + 1 + i) // count - 1 for i in range(count))
        num_probes = sum(
            _hamming_ball_size(width, threshold) for threshold in thresholds
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, count: int
) -> list[list[int]]:
    """Build equal-width partitions by greedily adding the bit most correlated with each one.

    ``cooccurrence`` holds, for each pair of bits, the number of fingerprints with both set.
    Grouping correlated bits concentrates the skew in a few partitions, which a fingerprint can then
    skip.
    """
    mean = cooccurrence.diagonal() / max(num_fingerprints, 1)
    std = np.sqrt(mean * (1 - mean)) + 1e-9
    covariance = cooccurrence / max(num_fingerprints, 1) - np.outer(mean, mean)
    correlation = np.abs(covariance) / np.outer(std, std) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining_partitions in range(count, 0, -1):
        selected: list[int] = []
        for _ in range(len(unassigned) // remaining_partitions):
            scores = correlation[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(scores.argmax()))
        partitions.append(selected)
    return partitions


def split_into_pieces(bits: list[int]) -> list[np.ndarray]:
    """Split a partition into pieces of at most ``PIECE_BITS`` bits."""
    return np.array_split(bits, math.ceil(len(bits) / PIECE_BITS))


def piece_values(bits: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Return the integer value of the piece's bits for each row from ``unpack_bits``."""
    return bits[:, piece] @ (1 << np.arange(len(piece)))


def build_bit_mask(bits) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


class ProbePlanner:
    """Chooses thresholds from per-piece histograms, which must be given in partition order."""

    def __init__(
        self, partitions: list[list[int]], histograms: np.ndarray, distance: int
    ):
        self._partitions = partitions
        self._distance = distance
        self._total = max(histograms[0].sum(), 1)
        frequencies = iter(histograms / self._total)
        self._shells = [
            [
                (piece, _shells(next(frequencies), len(piece), distance))
                for piece in split_into_pieces(bits)
            ]
            for bits in partitions
        ]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Find minimum-cost thresholds, indexed by (partition, fingerprint), by dynamic programming.

        The budget is ``distance + 1`` units, and a partition allocated u units has threshold u - 1.
        ``min_cost[u]`` is the minimum cost of allocating u units to the partitions seen so far.
        """
        budget = self._distance + 1
        bits = unpack_bits(fingerprints)
        min_cost = np.full((budget + 1, len(fingerprints)), math.inf)
        min_cost[0] = 0
        choices = []
        for partition in range(len(self._partitions)):
            costs = self._costs(partition, bits)
            options = [
                min_cost[units::-1] + costs[: units + 1] for units in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_cost = np.array([option.min(axis=0) for option in options])
        remaining = np.full(len(fingerprints), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, np.arange(len(fingerprints))])
            remaining = remaining - allocations[-1]
        return np.array(allocations[::-1]) - 1

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of (partition, masked lookup keys, query fingerprint for each key)."""
        for partition, thresholds in enumerate(self.thresholds(fingerprints)):
            bits = self._partitions[partition]
            for num_flips in range(min(thresholds.max(), len(bits)) + 1):
                flip_masks = np.array(
                    [
                        build_bit_mask(flipped)
                        for flipped in combinations(bits, num_flips)
                    ]
                )
                queries = fingerprints[thresholds >= num_flips]
                num_batches = math.ceil(
                    len(queries) * len(flip_masks) / _PROBE_BATCH_SIZE
                )
                for batch in np.array_split(queries, num_batches):
                    lookup_keys = (batch & build_bit_mask(bits))[:, None] ^ flip_masks
                    yield partition, lookup_keys.ravel(), batch.repeat(len(flip_masks))

    def _costs(self, partition: int, bits: np.ndarray) -> np.ndarray:
        """Estimate candidate and probe cost by (units, fingerprint), assuming independent pieces."""
        distances = range(self._distance + 1)
        candidate_counts = np.zeros((len(distances), len(bits)))
        candidate_counts[0] = self._total
        for piece, shells in self._shells[partition]:
            fractions = shells[:, piece_values(bits, piece)]
            candidate_counts = np.array(
                [sum(candidate_counts[d::-1] * fractions[: d + 1]) for d in distances]
            )
        probe_counts = np.array(
            [
                [_hamming_ball_size(len(self._partitions[partition]), d)]
                for d in distances
            ]
        )
        return np.vstack(
            [
                np.zeros(len(bits)),
                candidate_counts.cumsum(axis=0) + _PROBE_COST * probe_counts,
            ]
        )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _shells(frequencies: np.ndarray, width: int, distance: int) -> np.ndarray:
    """For each (d, value), return the fraction of fingerprints whose piece is d bits from value."""
    values = np.arange(2**width)
    shells = np.zeros((distance + 1, len(values)), np.float32)
    shells[0] = frequencies[values]
    for bit in range(width):
        shells[1:] += shells[:-1, values ^ (1 << bit)]
    return shells
