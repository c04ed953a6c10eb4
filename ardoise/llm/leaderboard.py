"""Task-local top-k accumulation of search candidates for a batch of queries."""

import numpy as np

_SENTINEL_ID = np.iinfo(np.int64).max


class TopKAccumulator:
    """Track the ``k`` highest scores per query, breaking ties by smaller id.

    ``floors`` holds the minimum score needed to enter each query's top ``k``. It never decreases.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors, self._k = min_scores.copy(), k
        self._last_ids = np.full(len(min_scores), _SENTINEL_ID)
        self._entries = [(np.empty(0, np.int64), np.empty(0, np.int64), min_scores[:0])]
        self._waiting = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer candidates, merging them once there are enough to amortize the sort."""
        min_scores = self.floors[queries]
        mask = (scores > min_scores) | (
            (scores == min_scores) & (ids <= self._last_ids[queries])
        )
        self._entries.append((queries[mask], ids[mask], scores[mask]))
        self._waiting += np.count_nonzero(mask)
        if 2 * self._waiting >= self._k * len(self.floors):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the current top-k (queries, ids, scores), sorted by query and descending score."""
        queries, ids, scores = map(np.concatenate, zip(*self._entries))
        # Sort in the opposite order and reverse, because negating the minimum int64 overflows.
        order = np.lexsort((~ids, scores, -queries))[::-1]
        ranks = np.arange(len(order)) - queries[order].searchsorted(queries[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self.floors[queries[kth]], self._last_ids[queries[kth]] = scores[kth], ids[kth]
        self._entries, self._waiting = [(queries[top_k], ids[top_k], scores[top_k])], 0
        return self._entries[0]
