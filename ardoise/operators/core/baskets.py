"""Exact frequent item pair counts that avoid a quadratic self-join on oversized baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.operators.core.joins import skew_join
from ardoise.operators.core.ranking import top_n_per_key
from ardoise.settings import get_block_rows
from ardoise.sources.scratch import materialize

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(items: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``items`` has one row per ``basket`` and ``item``, and is read several times. In the result,
    ``shared`` counts the baskets with both items, and ``support_a`` and ``support_b`` those of each.

    Two lossless filters prune the candidates. Support pruning: an infrequent item cannot be in a
    frequent pair. Prefix filtering: two items that share n baskets share one outside the n - 1
    largest of either, so candidate generation excludes each item's largest oversized baskets.
    """
    support = items.groupBy("item").agg(F.count("*").alias("support"))
    frequent_items = materialize(
        skew_join(
            items,
            support.where(F.col("support") >= min_support),
            ["item"],
            by=["basket"],
        )
    )
    basket_sizes = frequent_items.groupBy("basket").agg(F.count("*").alias("size"))
    oversized_baskets = materialize(
        basket_sizes.where(F.col("size") > get_block_rows(items.sparkSession) ** 0.5)
    )
    if oversized_baskets.isEmpty():
        pairs = _count_pairs(
            _select_pair_side(frequent_items, "a").join(
                _select_pair_side(frequent_items, "b"), "basket"
            )
        )
    else:
        oversized_basket_items = materialize(
            skew_join(frequent_items, oversized_baskets, ["basket"], by=["item"])
        )
        pairs = _count_pairs_with_oversized_baskets(
            frequent_items, oversized_basket_items, min_support - 1
        )
    return pairs.where(F.col("shared") >= min_support)


def _select_pair_side(items: DataFrame, side: str) -> DataFrame:
    return items.selectExpr(
        "basket", f"item AS item_{side}", f"support AS support_{side}"
    )


def _count_pairs(cooccurrences: DataFrame) -> DataFrame:
    ordered_pairs = cooccurrences.where("item_a < item_b")
    return ordered_pairs.groupBy(*_PAIR_COLUMNS, "support_a", "support_b").agg(
        F.count("*").alias("shared")
    )


def _count_pairs_with_oversized_baskets(
    frequent_items: DataFrame, oversized_basket_items: DataFrame, max_excluded: int
) -> DataFrame:
    """Generate candidates without each item's largest baskets, then add those baskets' counts."""
    excluded = top_n_per_key(
        oversized_basket_items, ["item"], [F.desc("size"), "basket"], max_excluded
    )
    excluded = excluded.select("basket", "item")
    included = materialize(
        frequent_items.join(excluded, ["basket", "item"], "left_anti")
    )
    cooccurrences = skew_join(
        _select_pair_side(included, "a"),
        _select_pair_side(included, "b"),
        ["basket"],
        by=["item_a"],
        fan_out=True,
    )
    candidates = materialize(_count_pairs(cooccurrences))

    def join_excluded_baskets(item_col: str, other_col: str) -> DataFrame:
        baskets = excluded.withColumnRenamed("item", item_col)
        joined = skew_join(
            candidates.select(*_PAIR_COLUMNS), baskets, [item_col], by=[other_col]
        )
        return joined.select(*_PAIR_COLUMNS, "basket", F.col(other_col).alias("item"))

    extra_counts = (
        join_excluded_baskets("item_a", "item_b")
        .unionByName(join_excluded_baskets("item_b", "item_a"))
        .join(oversized_basket_items, ["basket", "item"], "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count_distinct("basket").alias("more"))
    )
    total_shared = F.col("shared") + F.coalesce("more", F.lit(0))
    return (
        candidates.join(extra_counts, _PAIR_COLUMNS, "left")
        .withColumn("shared", total_shared)
        .drop("more")
    )
