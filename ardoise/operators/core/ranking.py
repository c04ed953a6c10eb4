"""Select the first, last or top N rows per key, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _pick_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _pick_row_per_key(df, keys, order_by, F.max_by)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return aggregated_df.select(*keys, "_row.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based ``rank_no``.

    Spark plans this as a window group limit on both sides of the shuffle for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)
