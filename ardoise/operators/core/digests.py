"""Diff two large multisets of rows while shuffling little more than the differences.

The digest of a multiset is its row count and the sum of its row hashes, so it is order-independent.
Digests are compared hierarchically: first for large groups, then for the subgroups of those that
differ, and so on. Only the mismatched subgroups at the last level are compared row by row.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.operators.core.joins import semi_join
from ardoise.sources.scratch import materialize

# Hashes are summed in three parts of this many bits, allowing 2^41 rows per group without overflow.
_PART_BITS = 22


def row_hash(columns: Iterable[Column | str]) -> Column:
    """Return a hash of the columns that, unlike plain ``xxhash64``, reflects which are null."""
    return F.xxhash64(
        *(part for column in columns for part in (column, F.isnull(column)))
    )


def hash_sum(hash_col: Column, sign: Column | int = 1) -> Column:
    """Aggregate hashes into an exact sum. With XOR, two extra copies of a row would cancel out."""
    # Sum the parts as plain integers and cast only each group's three totals to wide decimals.
    low, middle, high = (F.shiftright(hash_col, _PART_BITS * i) for i in range(3))
    parts = (
        low.bitwiseAND(2**_PART_BITS - 1),
        middle.bitwiseAND(2**_PART_BITS - 1),
        high,
    )
    part_sums = (F.sum(part * sign).cast("decimal(19)") for part in parts)
    return sum(total * 2 ** (_PART_BITS * i) for i, total in enumerate(part_sums)).cast(
        "decimal(38)"
    )


def find_mismatched_rows(
    signed_df: DataFrame, levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the rows of the groups in which two multisets differ.

    ``signed_df`` is the union of both sides, with a ``sign`` of 1 or -1 and a ``hash`` per row.
    Each level lists non-null columns that subdivide the groups of the previous level. The rows are
    scanned once per level, and only digests are shuffled.
    """
    keys, candidates_df = [], signed_df
    for level in levels:
        keys += level
        digests_df = candidates_df.groupBy(*keys).agg(
            F.sum("sign").alias("rows"),
            hash_sum(F.col("hash"), F.col("sign")).alias("hashes"),
        )
        mismatched_keys_df = materialize(
            digests_df.where("rows <> 0 OR hashes <> 0").select(*keys)
        )
        candidates_df = semi_join(signed_df, mismatched_keys_df, keys, by=["hash"])
    return candidates_df
