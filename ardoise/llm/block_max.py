"""Block-max inverted index for exact top-k search over sparse vectors."""

from typing import NamedTuple

import numpy as np

from ardoise.llm.batches import concat_ranges
from ardoise.llm.leaderboard import TopKAccumulator

# Number of most frequent terms whose posting lists are stored densely, with one entry per vector.
_DENSE_TERMS = 1024
# Each query scans its highest-bound block first, then the blocks up to this rank, then the rest.
_EARLY_BLOCKS = 4


class SparseVectors(NamedTuple):
    """``count`` sparse vectors in COO format: vector index (``rows``), term and positive weight."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive vectors, each storing its maximum weight.

    Summed over a query's terms, these maxima give an upper bound on the score of every vector in a
    block. A query skips any block whose bound is below its current k-th best score. Vectors are
    clustered by ``group_ids`` and by the frequent terms they contain, which keeps the bounds tight.
    """

    def __init__(
        self,
        vectors: SparseVectors,
        n_terms: int,
        group_ids: np.ndarray,
        block_size: int = 128,
    ):
        self._size = block_size
        self.blocks = -(-vectors.count // block_size)
        self.blocks_read = 0
        top_terms = np.argsort(-np.bincount(vectors.terms, minlength=n_terms))[
            :_DENSE_TERMS
        ]
        self._dense_terms = len(top_terms)
        self._column = np.full(n_terms, -1, np.int16)
        self._column[top_terms] = np.arange(len(top_terms))

        has_term = self._common(vectors._replace(weights=vectors.weights > 0))
        order = np.lexsort([*np.packbits(has_term, axis=1).T[::-1], group_ids])
        shape = (self.blocks, block_size)
        capacity = self.blocks * block_size
        self._numbers = np.pad(order, (0, capacity - vectors.count)).reshape(shape)
        reordered = vectors._replace(
            count=capacity, rows=order.argsort().astype(np.int32)[vectors.rows]
        )
        self._index_runs(self._rare(reordered), n_terms)
        self._dense = self._common(reordered).reshape(*shape, len(top_terms))
        self._dense_max = self._dense.max(axis=1)

    def _index_runs(self, rare: SparseVectors, n_terms: int) -> None:
        """Index the rare terms by run, where a run is the postings of one term in one block."""
        order = np.lexsort((rare.rows, rare.terms))
        terms, (blocks, offsets) = rare.terms[order], np.divmod(
            rare.rows[order], self._size
        )
        self._places, self._weights = offsets.astype(np.int16), rare.weights[order]
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_start = starts.astype(np.int32)
        self._run_length = np.diff(starts, append=len(terms)).astype(np.int32)
        self._run_block = blocks[starts].astype(np.min_scalar_type(self.blocks))
        self._run_max = np.maximum.reduceat(self._weights, starts)
        self._first_run = terms[starts].searchsorted(np.arange(n_terms + 1))

    def nearest(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, vector indices and scores of each query's top-k matches.

        Only vectors that share a term with the query match. Ties go to the lower vector index.
        """
        dense, (n_queries, rows, terms, weights) = self._common(queries), self._rare(
            queries
        )
        lengths = self._first_run[terms + 1] - self._first_run[terms]
        runs = concat_ranges(self._first_run[terms], lengths)
        query_ids = rows.repeat(lengths)
        query_weights = weights.repeat(lengths)
        blocks = self._run_block[runs]
        bounds = dense @ self._dense_max.T
        _scatter_add(
            bounds,
            query_ids * self.blocks + blocks,
            query_weights * self._run_max[runs],
        )

        block_order = blocks.argsort(kind="stable")
        by_block = np.split(
            block_order, blocks[block_order].searchsorted(np.arange(1, self.blocks))
        )
        phases = np.digitize(
            (-bounds).argsort(axis=1).argsort(axis=1), [1, _EARLY_BLOCKS]
        )
        top_k = TopKAccumulator(np.full(n_queries, np.finfo(float).tiny), k)
        for phase, block in np.ndindex(3, self.blocks):
            is_active = (phases[:, block] == phase) & (bounds[:, block] >= top_k.floors)
            if not len(active_ids := np.flatnonzero(is_active)):
                continue
            self.blocks_read += len(active_ids)
            scores = dense[active_ids] @ self._dense[block].T
            selected = by_block[block][is_active[query_ids[by_block[block]]]]
            score_rows = is_active.cumsum()[query_ids[selected]] - 1
            self._add_runs(scores, score_rows, runs[selected], query_weights[selected])
            hit_rows, hit_cols = np.nonzero(scores >= top_k.floors[active_ids, None])
            top_k.offer(
                active_ids[hit_rows],
                self._numbers[block, hit_cols],
                scores[hit_rows, hit_cols],
            )
        return top_k.best()

    def _common(self, vectors: SparseVectors) -> np.ndarray:
        """Return the weights of the most frequent terms as a dense matrix."""
        columns = self._column[vectors.terms]
        dense = np.zeros((vectors.count, self._dense_terms), vectors.weights.dtype)
        dense[vectors.rows[columns >= 0], columns[columns >= 0]] = vectors.weights[
            columns >= 0
        ]
        return dense

    def _rare(self, vectors: SparseVectors) -> SparseVectors:
        is_rare = self._column[vectors.terms] < 0
        return SparseVectors(
            vectors.count, *(values[is_rare] for values in vectors[1:])
        )

    def _add_runs(
        self,
        scores: np.ndarray,
        score_rows: np.ndarray,
        runs: np.ndarray,
        query_weights: np.ndarray,
    ) -> None:
        lengths = self._run_length[runs]
        postings = concat_ranges(self._run_start[runs], lengths)
        flat_indices = (score_rows * self._size).repeat(lengths) + self._places[
            postings
        ]
        _scatter_add(
            scores,
            flat_indices,
            query_weights.repeat(lengths) * self._weights[postings],
        )


def _scatter_add(
    matrix: np.ndarray, flat_indices: np.ndarray, values: np.ndarray
) -> None:
    matrix += np.bincount(flat_indices, values, matrix.size).reshape(matrix.shape)
