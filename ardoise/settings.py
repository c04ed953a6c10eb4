"""Library settings read from the Spark session configuration."""

import tempfile

from pyspark.sql import SparkSession

BLOCK_ROWS = "spark.ardoise.blockRows"
DEFAULT_BLOCK_ROWS = 65_536

HUGE_TABLE_BYTES = "spark.ardoise.hugeBytes"
DEFAULT_HUGE_TABLE_BYTES = 50 * 2**30

MAX_TENANT_DIRS = "spark.ardoise.maxOwnFolders"
DEFAULT_MAX_TENANT_DIRS = 256

# If set (e.g. "1 minute"), streams keep running and poll for new files at this trigger interval.
STREAM_INTERVAL = "spark.ardoise.streamInterval"

SHARED_DIR = "spark.checkpoint.dir"


def get_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key before the key is split across tasks."""
    block_rows = int(spark.conf.get(BLOCK_ROWS, str(DEFAULT_BLOCK_ROWS)))
    if block_rows < 1:
        raise ValueError(f"{BLOCK_ROWS} must be positive, not {block_rows}")
    return block_rows


def get_huge_table_bytes(spark: SparkSession) -> int:
    """Return the table size above which even one row per block of a key would overload a task."""
    return int(spark.conf.get(HUGE_TABLE_BYTES, str(DEFAULT_HUGE_TABLE_BYTES)))


def get_max_tenant_dirs(spark: SparkSession) -> int:
    """Return the maximum number of per-pharmacy directories when copies are written together."""
    return int(spark.conf.get(MAX_TENANT_DIRS, str(DEFAULT_MAX_TENANT_DIRS)))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ardoise-"))
    return sc.getCheckpointDir()
