"""Integer quantization of embeddings and tiled pairwise computation over two sets of vectors."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each component x is quantized to floor(SCALE * x).
SCALE = 256
# Memory budget for each side of a tile, stored as doubles.
TILE_BYTES = 2**25
EXACT_DOUBLE_LIMIT = 2**52
INT64_INFO = np.iinfo(np.int64)


def select_valid_vectors(
    vectors: DataFrame, scale: float, *extra_cols: str
) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``extra_cols``, dropping null or non-finite rows.

    Rows are deduplicated by ``vec_id``, keeping the maximum by ``embedding``, then ``extra_cols``.
    """
    doubles = F.col("embedding").cast("array<double>")
    max_abs = F.greatest(F.array_max(doubles), -F.array_min(doubles), F.lit(0.0))
    # array_contains returns null rather than false if the vector or any component is null.
    is_finite = ~F.array_contains(doubles, math.nan) & (max_abs * scale < math.inf)
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding", *extra_cols)
        .dropna()
        .where(is_finite)
        .groupBy("vec_id")
        .agg(F.max(F.struct("embedding", *extra_cols)).alias("greatest"))
        .select("vec_id", "greatest.*")
    )


def pad_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, fill_value: float = 0.0
) -> np.ndarray:
    """Stack numeric lists into a matrix, padding with ``fill_value``, which also sets the dtype."""
    matrix = np.full((len(lists), width), fill_value)
    lengths = pc.list_value_length(lists).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(lists)
    return matrix


def quantize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, width: int, scale: float
) -> np.ndarray:
    """Quantize embeddings to integer-valued doubles, zero-padding shorter ones to ``width``."""
    matrix = pad_to_matrix(embeddings, width)
    matrix *= scale
    return np.floor(matrix, out=matrix)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly for integer values, clamping to the int64 range."""
    max_abs = [float(np.abs(matrix).max(initial=0)) for matrix in (left, right)]
    if math.prod(max_abs) * left.shape[1] < EXACT_DOUBLE_LIMIT:
        return (left @ right.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(left) @ to_python_int(right).T)
        .clip(INT64_INFO.min, INT64_INFO.max)
        .astype(np.int64)
    )


def tile_side(width: int, tile_bytes: int) -> int:
    """Return the number of vectors of dimension ``width`` that fit in one side of a tile."""
    return max(1, tile_bytes // (8 * width))


def explode_tile_indices(count: int, first: int = 0) -> Column:
    """Generate one row per tile row or column index, from ``first`` to ``count - 1``."""
    return F.explode(F.sequence(F.lit(first), F.lit(count - 1)))


def apply_to_tiles(
    df: DataFrame, num_columns: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the records of each tile, identified by ``row`` and ``column``."""
    # Tiles are few and equal in cost, so assign them round-robin; hashing would leave tasks idle.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (
        (F.col("row").cast("long") * num_columns + F.col("column")) % num_partitions
    ).cast("int")
    partitioned_df = df.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned_df.groupBy("task", "row", "column").applyInArrow(
        lambda tile: func(tile), schema
    )
