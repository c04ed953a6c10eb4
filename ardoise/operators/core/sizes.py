"""DataFrame size estimates from query plan statistics, without running a job."""

from pyspark.sql import DataFrame

from ardoise.settings import get_huge_table_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes for a materialized table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, fraction: float = 1) -> bool:
    """Return whether the estimated size is at most ``fraction`` of the broadcast threshold."""
    threshold = fraction * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= threshold


def has_huge_source(df: DataFrame) -> bool:
    """Return whether any source table of the DataFrame exceeds the huge-table threshold."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    return max(sizes) > get_huge_table_bytes(df.sparkSession)
