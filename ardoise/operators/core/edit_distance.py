"""Similarity self-join for strings within edit distance 2, without an all-pairs comparison.

Two such strings become equal after deleting at most two characters from each, so they can be joined
on these deletion variants. Deletions are only needed where the two diverge: just after their common
prefix and just before their common suffix. Regardless of its length, a string has few positions at
which any other string diverges from it, so it has few variants.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ardoise.operators.core.blocks import (
    assign_blocks,
    join_block_aggregates,
    aggregate_blocks,
)
from ardoise.operators.core.joins import repartition_for_fan_out, skew_join
from ardoise.sources.scratch import materialize

MAX_EDITS = 2

# For the prefix and suffix of each length n: its hash, the next character, and that character's
# 1-based position. Suffix positions are negated to distinguish them from prefix positions.
_TRIE_STEPS_EXPR = """
    inline(array(
        struct(
            xxhash64(scope, 'start', left(text, n)) AS stem,
            if(n < length(text), ascii(substr(text, n + 1, 1)), -1) AS next,
            n + 1 AS place),
        struct(
            xxhash64(scope, 'end', right(text, n)) AS stem,
            if(n < length(text), ascii(substr(text, length(text) - n, 1)), -1) AS next,
            n - length(text) AS place)
    ))
"""

# Hash the text with the characters at i and j deleted. The first deletion is right after a common
# prefix or skipped (0); the second is at i + 1, right before a common suffix, or skipped (j = i).
_VARIANTS_EXPR = """
    explode(array_distinct(flatten(transform(starts, i ->
        transform(array_union(array(i, i + 1), filter(ends, j -> j > i)), j -> xxhash64(
            scope, left(text, i - 1) || substr(text, i + 1, j - i - 1) || substr(text, j + 1)
        ))
    )))) AS variant
"""


def find_similar_pairs(items_df: DataFrame) -> DataFrame:
    """Return the pairs of items whose texts are within Levenshtein distance 2.

    ``items_df`` has the columns ``scope``, ``text`` and ``item``, an orderable value that is unique
    within its scope. The result has ``scope``, ``item_a`` < ``item_b``, and their ``distance``.
    """
    items_df = repartition_for_fan_out(
        items_df.withColumn("text_id", F.xxhash64("scope", "text")), ["text_id"]
    )
    variants_df = (
        items_df.join(_find_branch_positions(items_df).hint("merge"), "text_id", "left")
        .withColumn("starts", F.expr("array_prepend(coalesce(starts, array()), 0)"))
        .withColumn("ends", F.expr("coalesce(ends, array())"))
        .selectExpr("scope", "text", "item", _VARIANTS_EXPR)
    )
    # Texts that share a variant are similar to each other, so each window partition is far smaller
    # than the number of pairs it produces.
    shared_variants_df = materialize(
        variants_df.withColumn(
            "holders", F.count("*").over(Window.partitionBy("variant"))
        ).where("holders > 1")
    )
    left_df, right_df = (
        shared_variants_df.selectExpr(
            "scope", "variant", f"text AS text_{side}", f"item AS item_{side}"
        )
        for side in "ab"
    )
    return (
        skew_join(left_df, right_df, ["scope", "variant"], by=["item_a"], fan_out=True)
        .where("item_a < item_b")
        .withColumn("distance", F.levenshtein("text_a", "text_b", MAX_EDITS))
        .where("distance >= 0")
        .select("scope", "item_a", "item_b", "distance")
        .distinct()
    )


def _find_branch_positions(items_df: DataFrame) -> DataFrame:
    """Return each ``text_id``'s branch positions in the prefix and suffix tries of its scope."""
    trie_steps_df = (
        assign_blocks(items_df, "text_id")
        .selectExpr("*", "explode(sequence(0, length(text))) AS n")
        .selectExpr("*", _TRIE_STEPS_EXPR)
    )
    trie_nodes_df = aggregate_blocks(
        trie_steps_df, ["stem"], (F.min("next") != F.max("next")).alias("forks")
    )
    # Spark's size estimates ignore ``explode``, so the merge hints prevent a broadcast join.
    return (
        join_block_aggregates(
            trie_steps_df, trie_nodes_df.where("forks").hint("merge"), ["stem"]
        )
        .groupBy("text_id")
        .agg(
            F.expr("collect_set(place) FILTER (WHERE place > 0)").alias("starts"),
            F.expr("collect_set(-place) FILTER (WHERE place < 0)").alias("ends"),
        )
    )
