"""Posting lists split into blocks of similar documents, with summaries that upper-bound scores.

Each ``lexical`` task runs this on one shard of the corpus. The blocking follows Bruch et al.
("Efficient inverted indexes for approximate retrieval over learned sparse representations", 2024),
but neither posting lists nor summaries are pruned, so the search is exact.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ardoise.llm.leaderboard import TopKAccumulator


class BlockedPostingList(NamedTuple):
    """The documents that contain a term, stored contiguously by block."""

    members: np.ndarray
    sizes: np.ndarray
    # Terms that can be queried together with this one, and their maximum impacts by (term, block).
    coordinates: np.ndarray
    summaries: np.ndarray


class TermBlockIndex:
    """An inverted index over a (term, document) ``impacts`` matrix, queried by sorted term ids.

    A score is the sum of weight times impact over the query terms. Term ids must be assigned in
    descending order of weight. Each posting list is split into blocks lazily, on first access.
    """

    def __init__(
        self,
        ids: np.ndarray,
        impacts: np.ndarray,
        weights: np.ndarray,
        queries: Sequence[np.ndarray],
        block_size: int,
    ):
        self._ids = ids
        self._impacts = impacts
        self._weights = weights
        self._block_size = block_size
        self._ceilings = impacts.max(axis=1) * weights
        self._lists: dict[int, BlockedPostingList] = {}
        self._asked_with = defaultdict(list)
        for query in queries:
            for i in np.flatnonzero(self._ceilings[query]).tolist():
                self._asked_with[query.item(i)].append(query[i:])
        self.postings_scored = self.postings_skipped = 0

    def search(self, query: np.ndarray, top_k: TopKAccumulator) -> None:
        """Add every document that could rank in the top k to the query's own accumulator.

        Posting lists are traversed in descending order of term weight. A document first seen in a
        list contains none of the earlier terms, so only the remaining terms contribute to its upper
        bound and score.
        """
        is_unvisited = np.ones(len(self._ids), bool)
        max_remaining_scores = self._ceilings[query][::-1].cumsum()[::-1]
        for i in np.flatnonzero(self._ceilings[query]).tolist():
            if max_remaining_scores[i] < top_k.floors[0]:
                break
            if not self._impacts[query[i]][is_unvisited].any():
                continue
            remaining_terms = query[i:]
            postings = self._blocked(query.item(i))
            bounds = (
                self._weights[remaining_terms]
                @ postings.summaries[postings.coordinates.searchsorted(remaining_terms)]
            )
            is_new = is_unvisited[postings.members]
            meets_threshold = bounds >= top_k.floors[0]
            candidates = postings.members[
                is_new & meets_threshold.repeat(postings.sizes)
            ]
            is_unvisited[postings.members] = False
            self.postings_scored += len(candidates)
            self.postings_skipped += np.count_nonzero(is_new) - len(candidates)
            if len(candidates):
                scores = (
                    self._weights[remaining_terms]
                    @ self._impacts[remaining_terms[:, None], candidates]
                )
                top_k.offer(np.zeros_like(candidates), self._ids[candidates], scores)

    def _blocked(self, term: int) -> BlockedPostingList:
        if term not in self._lists:
            members = np.flatnonzero(self._impacts[term])
            coordinates = np.unique(np.concatenate(self._asked_with[term]))
            vectors = self._impacts[coordinates[:, None], members]
            order, starts = _cluster_columns(
                vectors, self._weights[coordinates], self._block_size
            )
            summaries = np.maximum.reduceat(vectors[:, order], starts, axis=1)
            sizes = np.append(starts[1:], len(members)) - starts
            self._lists[term] = BlockedPostingList(
                members[order], sizes, coordinates, summaries
            )
        return self._lists[term]


def _cluster_columns(
    vectors: np.ndarray, weights: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that groups similar columns, and the start offset of each block.

    Runs one k-means assignment step, using a sample of the columns as centroids. Clusters larger
    than twice ``block_size``, such as those caused by many duplicates, are split.
    """
    indices = np.arange(vectors.shape[1])
    if len(indices) <= block_size:
        return indices, indices[:1]
    points = vectors.T.astype(np.float32) * weights.astype(np.float32)
    centroids = points[::block_size]
    cluster_ids = (
        points @ centroids.T - np.einsum("cd,cd->c", centroids, centroids) / 2
    ).argmax(axis=1)
    order = cluster_ids.argsort(kind="stable")
    rank_in_cluster = indices - cluster_ids[order].searchsorted(cluster_ids[order])
    return order, np.flatnonzero(rank_in_cluster % (2 * block_size) == 0)
