"""Exact medians of amounts, without collecting all of a key's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.operators.core.blocks import (
    assign_blocks_by_sampling,
    key_sum,
    running_sum,
    scan,
)


def lower_median(
    histogram_df: DataFrame, keys: Sequence[str], amount_col: str, weight_col: str
) -> DataFrame:
    """Return the median amount per key, using the lower middle value when the count is even.

    ``histogram_df`` has one row per key and amount, with its frequency in ``weight_col``. It is
    read more than once, so ``materialize`` it first if it is expensive to compute.
    """
    cumulative_df = scan(
        assign_blocks_by_sampling(histogram_df, keys, [amount_col]),
        keys,
        [amount_col],
        _reached=running_sum(weight_col),
        _all=key_sum(weight_col),
    )
    median_rank = F.expr("(_all + 1) div 2")
    cum_weight = F.col("_reached")
    return cumulative_df.where(
        median_rank.between(cum_weight - F.col(weight_col) + 1, cum_weight)
    ).select(*keys, amount_col)
