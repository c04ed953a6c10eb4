"""Join helpers, including a skew-aware equi-join that salts hot keys across tasks."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.operators.core.bloom import apply_bloom_filter, split_by_bloom_filter
from ardoise.operators.core.sizes import fits_broadcast
from ardoise.settings import get_block_rows
from ardoise.sources.scratch import materialize

# The list of hot keys is broadcast, so its size is capped. A key beyond the cap is joined unsalted
# and accounts for less than one ten-thousandth of the work.
MAX_HOT_KEYS = 10_000
MAX_PARTS = 16_384
# Scan filters use an IN list for up to MAX_LISTED IDs and range predicates for up to MAX_RANGED.
MAX_LISTED, MAX_RANGED = 500, 50_000
MAX_RANGES = 64


class ScanFilter(NamedTuple):
    """A predicate that matches a set of IDs. If ``exact``, it has no false positives."""

    condition: Column
    exact: bool


def repartition_for_fan_out(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, however small the input is."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def scan_filter(ids: DataFrame) -> ScanFilter:
    """Build a predicate for a single integer column of IDs, as selective as their count allows.

    Unlike a semi join, the predicate is pushed down to the scan, which enables data skipping.
    """
    (id_col,) = ids.columns
    values = sorted(row[0] for row in ids.dropna().take(MAX_RANGED + 1))
    if len(values) <= min(MAX_LISTED, get_block_rows(ids.sparkSession)):
        return ScanFilter(
            F.expr(f"{id_col} IN ({', '.join(map(str, values)) or 'NULL'})"), True
        )
    if len(values) > MAX_RANGED:
        return ScanFilter(F.lit(True), False)
    gap_threshold = (values[-1] - values[0]) // MAX_RANGES + 1
    gap_bounds = [
        value
        for pair in pairwise(values)
        if pair[1] - pair[0] > gap_threshold
        for value in pair
    ]
    bounds = [values[0], *gap_bounds, values[-1]]
    return ScanFilter(
        reduce(or_, map(F.col(id_col).between, bounds[::2], bounds[1::2])), False
    )


def materialize_if_shuffled(joined_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Materialize a join result for reuse, unless ``lookup_df`` is small enough to broadcast.

    Recomputing a broadcast join is cheaper than writing its result; recomputing a shuffle is not.
    """
    return joined_df if fits_broadcast(lookup_df) else materialize(joined_df)


def prefilter_rows(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows that match the materialized ``lookup_df``, without shuffling ``df``.

    If the lookup is too large to broadcast, a Bloom filter is used, which allows false positives.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), lookup_df.columns, "left_semi")
    return apply_bloom_filter(df, lookup_df, lookup_df.columns)


def semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *, by: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are in the materialized ``lookup_df``, shuffling few other rows.

    If there are too many keys to broadcast, a Bloom filter is applied before the exact join.
    """
    lookup_df = lookup_df.select(*keys)
    candidates_df = (
        df if fits_broadcast(lookup_df) else apply_bloom_filter(df, lookup_df, keys)
    )
    return skew_join(candidates_df, lookup_df, keys, "left_semi", by=by)


def bloom_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join wide rows to a narrow materialized lookup in which many of them have no match.

    A Bloom filter lets nearly all unmatched rows bypass the shuffle, at the cost of reading ``df``
    twice. Key types must match on both sides, and there must be no hot keys.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    # A shuffle hash join avoids sorting the wide rows.
    joined_df = candidates_df.join(lookup_df.hint("shuffle_hash"), list(keys), "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    by: Sequence[str],
    fan_out: bool = False,
) -> DataFrame:
    """Run a skew-aware ``df.join(lookup_df, keys, how)``: inner, left, left semi or left anti.

    The lookup is broadcast if it is small enough. Otherwise the rows of each hot key are salted
    with a hash of the ``by`` columns, which should have high cardinality within a key, and the
    key's lookup rows are replicated for each salt. Set ``fan_out`` if a key can have many lookup
    rows: keys are then weighted by their output row count. Hot keys are collected eagerly so that
    reusing the result does not recompute them.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        if fan_out and how == "inner":
            # Drop unmatched rows first to avoid repartitioning them.
            df = df.join(F.broadcast(lookup_df), keys, "left_semi")
        return (repartition_for_fan_out(df, by) if fan_out else df).join(
            F.broadcast(lookup_df), keys, how
        )

    weights_df = df.groupBy(*keys).agg(F.count("*").cast("double").alias("_weight"))
    if fan_out:
        weights_df = weights_df.join(lookup_df.groupBy(*keys).count(), keys).withColumn(
            "_weight", F.col("_weight") * F.col("count")
        )
    top_keys_df = (
        weights_df.select(
            *keys,
            F.ceil(F.col("_weight") / get_block_rows(df.sparkSession)).alias("_n"),
        )
        .where("_n > 1")
        .orderBy(F.desc("_n"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    if not len(hot_keys_table := top_keys_df.toArrow()):
        return df.join(lookup_df, keys, how)

    hot_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(hot_keys_table, top_keys_df.schema)
    )
    num_salts = F.least(F.coalesce("_n", F.lit(1)), F.lit(MAX_PARTS))
    # Rows with a null join key never match, so they can take any salt.
    has_null_key = reduce(or_, map(F.isnull, keys))
    salt = F.pmod(F.xxhash64(*by), F.when(has_null_key, MAX_PARTS).otherwise(num_salts))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn("_part", salt).drop("_n")
    replicated_df = (
        lookup_df.join(hot_keys_df, keys, "left")
        .withColumn("_part", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_n")
    )
    return salted_df.join(replicated_df, [*keys, "_part"], how).drop("_part")
