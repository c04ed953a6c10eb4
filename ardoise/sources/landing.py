"""Readers for the landing directory of downloaded statement files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.functions.downloads import parse_statement_path
from ardoise.sources.files import HadoopFileSystem


def default_landing_dir(data_dir: str) -> str:
    """Return the default landing directory for downloads."""
    return f"{data_dir}/downloads"


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list each file's ``file_path`` and ``size_bytes`` without opening it.

    A missing directory is treated as empty.
    """
    return _read_binary_files(spark, directory).selectExpr(
        "path AS file_path", "length AS size_bytes"
    )


def read_statement_pdfs(
    spark: SparkSession, directory: str, tenant_id: int | None
) -> DataFrame:
    """Read a pharmacy's files as ``statement_pdfs`` rows, deriving id, key and time from paths."""
    files = _read_binary_files(spark, directory).select(
        "path", "content", *parse_statement_path("path")
    )
    return files.select(
        F.xxhash64("path").alias("statement_id"),
        F.lit(tenant_id).cast("bigint").alias("tenant_id"),
        F.col("path_key").alias("client_key"),
        F.col("path").alias("file_path"),
        F.col("started_at").alias("fetched_at"),
        "content",
    )


def _read_binary_files(spark: SparkSession, directory: str) -> DataFrame:
    paths = [directory] if HadoopFileSystem(spark, directory).exists(directory) else []
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
