"""Exact top-k search by inner product, with columnar branch and bound.

Queries and candidates meet in *tiles* that are as large as a task's memory allows; neither side is
broadcast. A tile stores its candidates vertically, one band of dimensions after the other, heaviest
first. Scores are added up band by band. What the remaining bands can still add is at most the
product of the remaining norms, which rules out the candidates that can no longer reach a query's
k-th best known score. After every band the survivors are compacted, and the next band is read for
them alone.

The higher that k-th score, the sooner candidates drop out. So the first column of tiles is searched
before the others, which start from the scores that it has found.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.llm.leaderboard import TopKAccumulator
from ardoise.llm.vectors import (
    EXACT_DOUBLE_LIMIT,
    INT64_INFO,
    SCALE,
    TILE_BYTES,
    apply_to_tiles,
    explode_tile_indices,
    inner_products,
    quantize_embeddings,
    tile_side,
    select_valid_vectors,
)
from ardoise.operators.core.ranking import top_n_per_key
from ardoise.sources.scratch import materialize

BAND_WIDTH = 8
# A band of this many candidates stays in the processor's cache.
_BLOCK_SIZE = 8192
_CANDIDATES_PER_RESULT = 4
# Bounds are computed in doubles and widened by this share of the norms, so rounding never prunes.
_BOUND_TOLERANCE = 1e-9


def top_k_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    scale: float = SCALE,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """For each query its ``k`` best vectors: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both frames have ``vec_id`` and ``embedding``. A component x counts as ``floor(scale * x)``, so
    scores are exact integers; one beyond the range of a long is clamped to it. A query is never
    matched with its own id, and ties go to the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component take no part. Of rows that
    share an id, the greatest vector counts. A shorter vector is padded with zeros. Further columns
    are ignored, and if either side is empty, so is the result.
    """
    if min(k, tile_bytes) < 1 or not scale > 0:
        raise ValueError("k, the scale and the tile size must be positive")
    vectors, queries = materialize(select_valid_vectors(vectors, scale)), materialize(
        select_valid_vectors(queries, scale)
    )
    (n_vectors, n_queries), widths = zip(
        *(
            each.agg(F.count("*"), F.max(F.size("embedding"))).first()
            for each in (vectors, queries)
        )
    )
    width = BAND_WIDTH * math.ceil(max(each or 1 for each in widths) / BAND_WIDTH)
    side = tile_side(width, tile_bytes)
    columns = max(1, math.ceil(n_vectors / side))
    # A small search is still worth all the cores.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    rows = max(1, math.ceil(n_queries / side), cores // columns)

    asking = queries.withColumn("row", F.pmod(F.hash("vec_id"), F.lit(rows)))
    offered = vectors.withColumn("column", F.pmod(F.hash("vec_id"), F.lit(columns)))

    def search(asking: DataFrame, offered: DataFrame) -> DataFrame:
        members = asking.unionByName(
            offered.withColumn("row", explode_tile_indices(rows)), True
        )
        work = partial(_search_tile, k, width, scale)
        return apply_to_tiles(
            members, columns, work, "query_id long, vec_id long, score long"
        )

    def ranked(found: DataFrame) -> DataFrame:
        return top_n_per_key(found, ["query_id"], [F.desc("score"), "vec_id"], k)

    unseeded = asking.withColumns({"column": F.lit(0), "floor": F.lit(INT64_INFO.min)})
    best = ranked(search(unseeded, offered.where("column = 0")))
    if columns > 1:
        best = materialize(best)
        floors = best.where(f"rank_no = {k}").selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        seeded = (
            asking.join(floors, "vec_id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(INT64_INFO.min)))
            .withColumn("column", explode_tile_indices(columns, first=1))
        )
        best = ranked(
            search(seeded, offered.where("column > 0")).union(best.drop("rank_no"))
        )
    return best.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def _search_tile(k: int, width: int, scale: float, tile: pa.Table) -> pa.Table:
    vectors = split_into_bands(quantize_embeddings(tile["embedding"], width, scale))
    ids = tile["vec_id"].to_numpy()
    asks = tile["floor"].is_valid().to_numpy()
    queries = vectors[asks]
    query_ids = ids[asks]
    candidates = np.flatnonzero(~asks)
    board = TopKAccumulator(tile["floor"].drop_null().to_numpy(), k)
    for first in range(0, len(candidates), _BLOCK_SIZE):
        members = candidates[first : first + _BLOCK_SIZE]
        block = VerticalBlock(ids[members], vectors[members])
        found = list(block.best(query_ids, queries, k, board.floors))
        board.offer(*np.array(found, np.int64).reshape(-1, 3).T)
    asked, *best = board.best()
    return pa.table([query_ids[asked], *best], ["query_id", "vec_id", "score"])


def split_into_bands(vectors: np.ndarray) -> np.ndarray:
    """Vectors by (vector, band, dimension), with the dimensions of the most mass first."""
    heaviest_first = np.argsort(-np.einsum("vd,vd->d", vectors, vectors))
    return vectors.take(heaviest_first, axis=1).reshape(len(vectors), -1, BAND_WIDTH)


def _remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Row b has the norm of each vector without its first b bands, down to a row of zeros."""
    mass = np.pad(np.einsum("vbd,vbd->bv", vectors, vectors), ((0, 1), (0, 0)))
    return np.sqrt(mass[::-1].cumsum(axis=0)[::-1], order="C")


class VerticalBlock:
    """Whole-numbered vectors, given as (vector, band, dimension) and stored band by band.

    ``products`` counts the components that searches have multiplied.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._bands = np.ascontiguousarray(vectors.transpose(1, 0, 2))
        self._remaining = _remaining_norms(vectors)
        self._largest_norm = self._remaining[0].max(initial=0)
        self.products = 0

    def best(
        self, own_ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray
    ) -> Iterator[tuple]:
        """The query's number, id and score of its best other vectors that reach its floor."""
        remaining = _remaining_norms(queries).T
        for number, query in enumerate(queries):
            # The least long may be a clamped score, below which the true one lies.
            floor = (
                -math.inf if floors[number] == INT64_INFO.min else float(floors[number])
            )
            alive, scores = self._survivors(
                own_ids[number], query, remaining[number], k, floor
            )
            if self._largest_norm * remaining[number, 0] < EXACT_DOUBLE_LIMIT:
                scores = scores.astype(np.int64)
            else:
                scores = inner_products(
                    query.reshape(1, -1), np.hstack(self._bands[:, alive])
                )[0]
            for at in np.lexsort((self._ids[alive], ~scores))[:k]:
                yield number, self._ids[alive[at]], scores[at]

    def _survivors(
        self,
        own_id: int,
        query: np.ndarray,
        remaining: np.ndarray,
        k: int,
        floor: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The positions and scores of the vectors that no bound rules out."""
        alive = np.flatnonzero(self._ids != own_id)
        scores = np.zeros(len(alive))
        slack = _BOUND_TOLERANCE * self._largest_norm * remaining[0]
        for done, band in enumerate(self._bands, 1):
            scores += band.take(alive, axis=0) @ query[done - 1]
            self.products += len(alive) * band.shape[1]
            floor = min(
                max(floor, self._reached(query, done, alive, scores, k)), INT64_INFO.max
            )
            bounds = scores + remaining[done] * self._remaining[done].take(alive)
            # Written so that a bound which has overflowed to NaN rules nothing out.
            if (ruled_out := bounds < floor - slack).any():
                kept = np.flatnonzero(~ruled_out)
                alive = alive.take(kept)
                scores = scores.take(kept)
        return alive, scores

    def _reached(
        self,
        query: np.ndarray,
        done: int,
        alive: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> float:
        """A score that k vectors reach, found by finishing the leader of each of a few strips."""
        strips = min(_CANDIDATES_PER_RESULT * k, len(alive))
        if strips < k:
            return -math.inf
        width = len(alive) // strips
        leaders = scores[: strips * width].reshape(strips, width).argmax(axis=1)
        leaders += np.arange(0, strips * width, width)
        unread = self._bands[done:, alive[leaders]]
        self.products += unread.size
        return np.partition(
            scores[leaders] + np.einsum("bvd,bd->v", unread, query[done:]), -k
        )[-k]
