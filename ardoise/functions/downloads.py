"""Column expressions for the download log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ardoise.functions.text import regexp_extract_or_null

# A valid statement needs this HTTP status and minimum size; smaller responses are error pages.
HTTP_OK = 200
MIN_FILE_BYTES = 1000

# Statements land as <key>/<key>_<epoch milliseconds>.pdf.
STATEMENT_PATH_PATTERN = r"(?:\A|/)([0-9]+)/\1_([0-9]{1,13})\.pdf\z"

STATUS_USABLE = "usable"

# Sort key that orders downloads from oldest to newest.
FETCH_ORDER_COLUMNS = ("fetched_at", "statement_id")


def is_usable() -> Column:
    """Check whether the download returned a statement. Never null; supports predicate pushdown."""
    size = F.col("size_bytes")
    return (
        F.col("http_status").eqNullSafe(HTTP_OK)
        & size.isNotNull()
        & (size >= MIN_FILE_BYTES)
    )


def file_status() -> Column:
    """Return ``usable`` or the failure reason, based on file size only."""
    size = F.col("size_bytes")
    return (
        F.when(size.isNull(), "no_file")
        .when(size < MIN_FILE_BYTES, "too_small")
        .otherwise(STATUS_USABLE)
    )


def download_status() -> Column:
    """Return ``usable`` or the first failure reason that applies to the download."""
    http_status = F.col("http_status")
    return (
        F.when(http_status.isNull(), "no_response")
        .when(http_status != HTTP_OK, "http_error")
        .otherwise(file_status())
    )


def fetch_order_key() -> Column:
    """Return a sort key that is greater for more recent downloads."""
    return F.struct(*FETCH_ORDER_COLUMNS)


def parse_statement_path(path: str) -> list[Column]:
    """Extract ``file_name`` and, if the path is well-formed, ``path_key`` and ``started_at``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    milliseconds = regexp_extract_or_null(path, STATEMENT_PATH_PATTERN, 2).cast(
        "bigint"
    )
    return [
        F.substring_index(path, "/", -1).alias("file_name"),
        regexp_extract_or_null(path, STATEMENT_PATH_PATTERN, 1).alias("path_key"),
        F.timestamp_add("MILLISECOND", milliseconds, epoch).alias("started_at"),
    ]
