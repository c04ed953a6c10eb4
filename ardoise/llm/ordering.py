"""Seeded random ordering of rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_ROWS = 65_536
_MIN_BUCKETS, _MAX_BUCKETS = 2**8, 2**20


def bucket_count(num_rows: int) -> int:
    """Return a power-of-two bucket count for ``num_rows``, independent of cluster configuration."""
    return min(
        max(1 << (num_rows // _BUCKET_ROWS).bit_length(), _MIN_BUCKETS), _MAX_BUCKETS
    )


def assign_random_order(
    df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    seed: int,
    num_buckets: int,
    *,
    size: str | None = None,
    lap: str | None = None,
) -> DataFrame:
    """Add ``number``, a zero-based row number in random order within each non-null key.

    If a ``size`` column is given, each row advances the numbering by its size. ``lap`` names an
    optional epoch column: all rows of one epoch precede the next, and each epoch has its own order.

    The order is derived from a hash of ``id_cols``, so it is deterministic across task retries.
    Rows are sorted only within buckets, and only per-bucket totals are combined across buckets.
    """
    row_size = F.col(size) if size else F.lit(1)
    epoch = F.col(lap).cast("long") if lap else F.lit(0)
    # xxhash64 skips nulls, so epoch 0 has the same order as when there is no epoch column.
    sort_hash = F.xxhash64(F.lit(seed), F.nullif(epoch, F.lit(0)), *id_cols)
    bucketed_df = df.withColumn("lot", sort_hash).withColumn(
        "bucket", epoch * num_buckets + F.pmod("lot", F.lit(num_buckets))
    )
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("bucket")) - F.col(
        "count"
    )
    bucket_totals = bucketed_df.groupBy(key, "bucket").agg(
        F.sum(row_size).alias("count")
    )
    bucket_offsets = bucket_totals.select(key, "bucket", offset.alias("earlier"))
    bucket_window = Window.partitionBy(key, "bucket").orderBy("lot", *id_cols)
    running_total = F.sum(row_size).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.join(bucket_offsets, [key, "bucket"])
        .withColumn("number", F.col("earlier") + running_total - row_size)
        .drop("lot", "bucket", "earlier")
    )
