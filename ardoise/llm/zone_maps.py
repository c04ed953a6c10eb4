"""Top-k vector search within score windows, over Parquet blocks pruned by zone maps.

Vectors that are consecutive along a Hilbert curve form a *block*, stored as one Parquet row. Its
*zone map* holds the min and max of each dimension and of the label. Interval arithmetic on these
bounds the scores of all its vectors for a given anchor, and the anchor reads the block only if that
range overlaps one of its score windows.

A search runs in two phases, in tiles of bounded size. First, anchor groups select candidate blocks
using only the zone maps. Then only those blocks are read and sent to the groups that selected them.
There each anchor prunes blocks again, using windows that narrow as its top-k results improve.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ardoise.llm.batches import Batches, rows_to_batch
from ardoise.llm.hilbert import hilbert_keys
from ardoise.llm.leaderboard import TopKAccumulator
from ardoise.llm.vectors import (
    INT64_INFO,
    apply_to_tiles,
    explode_tile_indices,
    inner_products,
    pad_to_matrix,
    quantize_embeddings,
)
from ardoise.operators.core.joins import scan_filter, skew_join
from ardoise.operators.core.ranking import top_n_per_key
from ardoise.sources.scratch import materialize

_CURVE_BITS = 4
# Batch sizes for comparing anchors against zone maps.
_ANCHORS_AT_ONCE, _ZONES_AT_ONCE = 1024, 256
# A block is replicated to each anchor group that reads it, so its components are stored in the
# narrowest of these dtypes that fits them all. The dtype is inferred from the byte length on read.
_COMPONENT_TYPES = {1: "<i1", 2: "<i2", 4: "<i4", 8: "<f8"}

_ZONE_MAP_COLUMNS = ["lowest", "highest", "least_label", "greatest_label"]
_CONTENT_COLUMNS = ["ids", "labels", "components"]
_BLOCKS_SCHEMA = pa.schema(
    [
        ("segment", pa.int32()),
        ("block", pa.int64()),
        *((name, pa.list_(pa.float64())) for name in _ZONE_MAP_COLUMNS[:2]),
        *((name, pa.int64()) for name in _ZONE_MAP_COLUMNS[2:]),
        *((name, pa.list_(pa.int64())) for name in _CONTENT_COLUMNS[:2]),
        ("components", pa.binary()),
    ]
)
_SELECTED_BLOCKS_SCHEMA = pa.schema(
    [("row", pa.int32()), ("segment", pa.int32()), ("block", pa.int64())]
)
_HITS_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ("anchor_id", "window", "vec_id", "score")
)


class BlockLayout(NamedTuple):
    """Vector dimensionality, quantization scale, and vectors per block and per tile side."""

    width: int
    scale: float
    block_size: int
    tile_side: int


def add_hilbert_key(vectors: DataFrame, width: int) -> DataFrame:
    """Add ``curve``, the Hilbert index of each ``embedding`` as a binary sort key."""
    # Clamp outliers to the outermost grid cells; otherwise all other values would share one cell.
    low, high = vectors.agg(
        F.percentile_approx(F.array_min("embedding"), 0.1),
        F.percentile_approx(F.array_max("embedding"), 0.9),
    ).first()
    bin_edges = np.linspace(low or 0, high or 0, 2**_CURVE_BITS + 1)[1:-1]

    def append_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys = hilbert_keys(
                bin_edges.searchsorted(pad_to_matrix(batch["embedding"], width)),
                _CURVE_BITS,
            )
            yield batch.append_column("curve", pa.array(map(bytes, keys), pa.binary()))

    return vectors.mapInArrow(
        append_keys, vectors.withColumn("curve", F.lit(b"")).schema
    )


class VectorBlocks:
    """A materialized table of ``vec_id``, ``label`` and ``embedding``, sorted and split into blocks.

    ``blocks`` is the Parquet table of blocks. A ``segment`` is the blocks that fill one tile side.
    """

    def __init__(self, vectors: DataFrame, order: Sequence[str], geometry: BlockLayout):
        self._order = [*order, "vec_id"]
        self._geometry = geometry
        count = vectors.count()
        # Use all cores even for a small search.
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        num_segments = max(
            count // geometry.tile_side + 1,
            min(num_cores, count // geometry.block_size),
        )
        self.blocks = materialize(
            vectors.repartitionByRange(num_segments, *self._order)
            .sortWithinPartitions(*self._order)
            .select(
                "vec_id", "label", "embedding", F.spark_partition_id().alias("segment")
            )
            .mapInArrow(
                partial(_split_into_blocks, geometry), from_arrow_schema(_BLOCKS_SCHEMA)
            )
        )
        self._segments = (self.blocks.agg(F.max("segment")).first()[0] or 0) + 1

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` vectors per window: ``anchor_id``, ``window``, ``vec_id``, ``score``.

        Anchors have the same columns as the vectors, plus inclusive window bounds in the arrays
        ``lows`` and ``highs``. ``same_label`` selects vectors with the anchor's label or with any
        other; self-matches are excluded. ``rank_no`` is 1-based, with ties going to the smaller id.
        """
        anchor_groups = self._in_groups(anchors)
        candidates = materialize(self._choose_blocks(anchor_groups, same_label))
        groups_by_block = candidates.groupBy("block").agg(
            F.collect_list("row").alias("rows")
        )
        scanned_blocks = self.blocks.where(
            scan_filter(groups_by_block.select("block")).condition
        )
        tile_blocks = (
            scanned_blocks.join(groups_by_block, "block")
            .withColumn("row", F.explode("rows"))
            .drop("rows")
        )
        tiles = materialize(candidates.select("row", "segment").distinct())
        tile_anchors = skew_join(
            anchor_groups, tiles, ["row"], by=["vec_id"], fan_out=True
        )

        tile_inputs = tile_anchors.unionByName(tile_blocks, allowMissingColumns=True)
        hits = apply_to_tiles(
            tile_inputs.withColumn("column", F.col("segment")),
            self._segments,
            partial(_search_tile_top_k, self._geometry, same_label, k),
            from_arrow_schema(_HITS_SCHEMA),
        )
        return top_n_per_key(
            hits, ["anchor_id", "window"], [F.desc("score"), "vec_id"], k
        )

    def _in_groups(self, anchors: DataFrame) -> DataFrame:
        """Assign nearby anchors to the same tile ``row``, since they read the same blocks."""
        num_groups = math.ceil(anchors.count() / self._geometry.tile_side)
        if num_groups > 1:
            anchors = anchors.repartitionByRange(num_groups, *self._order)
        tile_row = (F.spark_partition_id() if num_groups > 1 else F.lit(0)).alias("row")
        return materialize(
            anchors.select(tile_row, "vec_id", "label", "embedding", "lows", "highs")
        )

    def _choose_blocks(self, anchor_groups: DataFrame, same_label: bool) -> DataFrame:
        # A zone map is the size of two vectors, so one tile fits the zone maps of many segments.
        segments_per_tile = max(1, self._geometry.block_size // 2)
        num_columns = math.ceil(self._segments / segments_per_tile)
        tile_column = F.expr(f"int(segment div {segments_per_tile}) AS column")
        tile_inputs = anchor_groups.withColumn(
            "column", explode_tile_indices(num_columns)
        ).unionByName(
            self.blocks.select(
                "segment", "block", *_ZONE_MAP_COLUMNS, tile_column
            ).withColumn(
                "row",
                explode_tile_indices(
                    (anchor_groups.agg(F.max("row")).first()[0] or 0) + 1
                ),
            ),
            allowMissingColumns=True,
        )
        select_blocks = partial(_select_candidate_blocks, self._geometry, same_label)
        return apply_to_tiles(
            tile_inputs,
            num_columns,
            select_blocks,
            from_arrow_schema(_SELECTED_BLOCKS_SCHEMA),
        )


def _split_into_blocks(geometry: BlockLayout, batches: Batches) -> Batches:
    block_index = 0
    for batch in filter(len, batches):
        segment, blocks = batch["segment"][0].as_py(), []
        for rows in _slice_rows(batch, geometry.block_size):
            vectors = quantize_embeddings(
                rows["embedding"], geometry.width, geometry.scale
            )
            labels = rows["label"].to_numpy()
            zone_map = (
                vectors.min(axis=0),
                vectors.max(axis=0),
                labels.min(),
                labels.max(),
            )
            content = rows["vec_id"].to_numpy(), labels, _serialize_vectors(vectors)
            blocks.append((segment, segment << 32 | block_index, *zone_map, *content))
            block_index += 1
        yield rows_to_batch(blocks, _BLOCKS_SCHEMA)


def _serialize_vectors(vectors: np.ndarray) -> bytes:
    max_magnitude = max(vectors.max() + 1, -vectors.min())
    size = next((size for size in (1, 2, 4) if max_magnitude <= 2 ** (8 * size - 1)), 8)
    return vectors.astype(_COMPONENT_TYPES[size]).tobytes()


def _deserialize_vectors(
    components: pa.Buffer | bytes, count: int, width: int
) -> np.ndarray:
    values = np.frombuffer(
        components, _COMPONENT_TYPES[len(components) // (count * width)]
    )
    return values.reshape(count, width).astype(np.float64)


def _slice_rows[T: (pa.Table, pa.RecordBatch)](rows: T, size: int) -> Iterator[T]:
    return (rows.slice(offset, size) for offset in range(0, len(rows), size))


class AnchorBatch:
    """A bounded batch of anchors and their score windows, held in memory by a task."""

    def __init__(self, rows: pa.Table, geometry: BlockLayout, same_label: bool):
        self._ids = rows["vec_id"].to_numpy()
        self._labels = rows["label"].to_numpy()[:, None]
        self._vectors = quantize_embeddings(
            rows["embedding"], geometry.width, geometry.scale
        )
        self._width = geometry.width
        self._same_label = same_label
        # Pad with empty windows so that all anchors have the same number.
        num_windows = max(1, pc.max(pc.list_value_length(rows["lows"])).as_py())
        self._lows = pad_to_matrix(rows["lows"], num_windows, INT64_INFO.max)
        self._highs = pad_to_matrix(rows["highs"], num_windows, INT64_INFO.min)

    def must_read(self, zone_maps: pa.Table) -> np.ndarray:
        """Return an (anchor, block) mask of the blocks that may contain a match for any window."""
        min_scores, max_scores, has_label = self._bounds(zone_maps)
        return has_label & _ranges_overlap(
            min_scores, max_scores, self._lows, self._highs
        )

    def best(self, blocks: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` vectors in the blocks for each window."""
        top_k = TopKAccumulator(self._lows.ravel(), k)
        num_windows = self._lows.shape[1]
        thresholds = top_k.floors.reshape(self._lows.shape)
        for chunk in _slice_rows(blocks, _ZONES_AT_ONCE):
            min_scores, max_scores, has_label = self._bounds(chunk)
            for i, (ids, labels, components) in enumerate(
                zip(*chunk.select(_CONTENT_COLUMNS).columns)
            ):
                overlaps = _ranges_overlap(
                    min_scores[:, [i]], max_scores[:, [i]], thresholds, self._highs
                )
                if len(
                    anchor_indices := np.flatnonzero(has_label[:, i] & overlaps[:, 0])
                ):
                    vectors = _deserialize_vectors(
                        components.as_buffer(), len(ids), self._width
                    )
                    block = ids.values.to_numpy(), labels.values.to_numpy(), vectors
                    top_k.offer(
                        *self._read(anchor_indices, thresholds[anchor_indices], *block)
                    )
        slots, ids, scores = top_k.best()
        return pa.table(
            [self._ids[slots // num_windows], slots % num_windows, ids, scores],
            schema=_HITS_SCHEMA,
        )

    def _bounds(self, zone_maps: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the min and max possible score per (anchor, block), and whether a label may match."""
        mins, maxs = (
            pad_to_matrix(zone_maps[name], self._width)
            for name in _ZONE_MAP_COLUMNS[:2]
        )
        # A positive factor preserves the order of an interval's bounds; a negative one swaps them.
        by_sign = np.hstack([self._vectors.clip(min=0), self._vectors.clip(max=0)])
        min_scores = inner_products(by_sign, np.hstack([mins, maxs]))
        max_scores = inner_products(by_sign, np.hstack([maxs, mins]))
        min_label, max_label = (
            zone_maps[name].to_numpy() for name in _ZONE_MAP_COLUMNS[2:]
        )
        if self._same_label:
            return (
                min_scores,
                max_scores,
                (min_label <= self._labels) & (self._labels <= max_label),
            )
        return (
            min_scores,
            max_scores,
            (min_label != self._labels) | (max_label != self._labels),
        )

    def _read(
        self,
        anchor_indices: np.ndarray,
        thresholds: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score a block for the given anchors; return each hit's window slot, id and score."""
        scores = inner_products(self._vectors[anchor_indices], vectors)
        label_mask = (self._labels[anchor_indices] == labels) == self._same_label
        row_idx, vec_idx = np.nonzero(
            label_mask & (scores >= thresholds.min(axis=1)[:, None])
        )
        anchor_idx = anchor_indices[row_idx]
        ids = ids[vec_idx]
        scores = scores[row_idx, vec_idx]
        in_window = (thresholds[row_idx] <= scores[:, None]) & (
            scores[:, None] <= self._highs[anchor_idx]
        )
        hit_idx, window_idx = np.nonzero(
            in_window & (ids != self._ids[anchor_idx])[:, None]
        )
        return (
            anchor_idx[hit_idx] * thresholds.shape[1] + window_idx,
            ids[hit_idx],
            scores[hit_idx],
        )


def _ranges_overlap(
    min_scores: np.ndarray, max_scores: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return whether each (anchor, block) score range overlaps any (anchor, window) range."""
    starts = np.maximum(min_scores, lows.T[:, :, None])
    return (starts <= np.minimum(max_scores, highs.T[:, :, None])).any(axis=0)


def _split_anchors_and_blocks(
    tile: pa.Table, geometry: BlockLayout, same_label: bool
) -> tuple[Iterator, pa.Table]:
    is_block = tile["block"].is_valid()
    anchor_slices = _slice_rows(tile.filter(pc.invert(is_block)), _ANCHORS_AT_ONCE)
    return (
        AnchorBatch(rows, geometry, same_label) for rows in anchor_slices
    ), tile.filter(is_block)


def _select_candidate_blocks(
    geometry: BlockLayout, same_label: bool, tile: pa.Table
) -> pa.Table:
    anchor_batches, zone_maps = _split_anchors_and_blocks(tile, geometry, same_label)
    selected = np.zeros(len(zone_maps), bool)
    for anchors in anchor_batches:
        remaining = np.flatnonzero(~selected)
        for offset in range(0, len(remaining), _ZONES_AT_ONCE):
            indices = remaining[offset : offset + _ZONES_AT_ONCE]
            selected[indices] = anchors.must_read(zone_maps.take(indices)).any(axis=0)
    return zone_maps.select(_SELECTED_BLOCKS_SCHEMA.names).filter(selected)


def _search_tile_top_k(
    geometry: BlockLayout, same_label: bool, k: int, tile: pa.Table
) -> pa.Table:
    anchor_batches, blocks = _split_anchors_and_blocks(tile, geometry, same_label)
    return pa.concat_tables(
        [
            _HITS_SCHEMA.empty_table(),
            *(anchors.best(blocks, k) for anchors in anchor_batches),
        ]
    )
