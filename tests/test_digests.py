"""Test that hash sums are exact and have a low per-row cost."""

from pyspark.sql import functions as F

from ardoise.operators.core.digests import hash_sum
from tests.support import measured


def test_hash_sum_is_exact_without_per_row_decimal_arithmetic(spark):
    hashes = [2**63 - 1] * 3 + [-(2**63), -1, 0, 2**22, -(2**44) - 1]
    signs = [1, 1, 1, -1, 1, 1, -1, 1]
    df = spark.createDataFrame(zip(hashes, signs), "hash bigint, sign int")
    df.count()
    with measured(spark, "number of output rows") as node_metrics:
        sums = df.agg(
            hash_sum(F.col("hash")), hash_sum(F.col("hash"), F.col("sign"))
        ).first()
    assert tuple(sums) == (
        sum(hashes),
        sum(value * sign for value, sign in zip(hashes, signs)),
    )
    partial_sum_nodes = [node for node, _ in node_metrics if "partial_sum" in node]
    assert partial_sum_nodes and not any(
        "decimal" in node for node in partial_sum_nodes
    )
