"""A blocked Bloom filter that prefilters a table before a shuffle join.

The filter is a table of blocks of eight 64-bit words, and a key sets one bit in each word of its
block. It is built with one aggregation and probed with a broadcast join, so both steps use codegen.
It takes about three bytes per key regardless of key length, and its total size is capped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At this load, the false positive rate is about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast at about 100 MB. Beyond 33 million keys, the false positive rate rises.
MAX_BLOCKS = 2**20
# At this load, the false positive rate is nearly a third, so the filter is not worth building.
_SATURATION_THRESHOLD = 128

_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
# A shift uses the low six bits of its count, so one hash selects the bit for every word.
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))"
    for i in range(len(_WORD_COLUMNS))
]


def apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys may be in ``lookup_df``, without shuffling ``rows``.

    Follow with an exact join to remove false positives. Key types must match on both sides.
    ``lookup_df`` is counted eagerly and read again with the result, so it should be materialized.
    """
    return split_by_bloom_filter(rows, lookup_df, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see ``apply_bloom_filter``) and definite non-matches."""
    num_keys = lookup_df.count()
    num_blocks = min(num_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    if num_keys > num_blocks * _SATURATION_THRESHOLD:
        return rows, rows.limit(0)

    hash_cols = _hash_columns(keys, num_blocks)
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}")
        for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
    )
    bloom_df = (
        lookup_df.withColumns(hash_cols)
        .groupBy(F.col("_in_block").alias("_block_no"))
        .agg(*word_aggs)
    )
    all_bits_set = " AND ".join(
        f"{word} & {mask} <> 0" for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
    )
    hashed_df = rows.withColumns(hash_cols)
    might_contain = F.expr(f"_in_block = _block_no AND {all_bits_set}")

    def probe_filter(how: str) -> DataFrame:
        return hashed_df.join(F.broadcast(bloom_df), might_contain, how).drop(
            *hash_cols
        )

    return probe_filter("left_semi"), probe_filter("left_anti")


def _hash_columns(keys: Sequence[str], num_blocks: int) -> dict[str, Column]:
    return {
        "_in_block": F.pmod(F.xxhash64(*keys), F.lit(num_blocks)),
        "_bits": F.xxhash64(F.lit("bits"), *keys),
    }
