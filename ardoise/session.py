"""Spark session setup and tuning for the jobs. None of these settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ardoise.settings import is_local

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A word compresses to about three bytes, so even small inputs benefit from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing one pharmacy's directory is too cheap to justify a separate task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streams never drop late rows, so their state grows with the data and must be stored on disk.
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every sort and aggregation first zeroes a memory page, which can be 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # A single refresh generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` to use the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("ardoise").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with an independent copy of the configuration and its own temp views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if it uses the RocksDB state store, otherwise a clone that does."""
    if (
        spark.conf.get(_STATE_STORE_PROVIDER_KEY)
        != DEFAULT_SPARK_CONF[_STATE_STORE_PROVIDER_KEY]
    ):
        spark = clone_session(spark)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, DEFAULT_SPARK_CONF[_STATE_STORE_PROVIDER_KEY]
        )
    return spark
