"""Jobs that track requests and the statement downloads they trigger."""

from pyspark.sql import DataFrame, SparkSession

from ardoise.functions.downloads import file_status, is_usable, parse_statement_path
from ardoise.operators import downloads, requests
from ardoise.plans.posting import read_statements
from ardoise.sources.landing import default_landing_dir, list_files
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Overwrite, Store
from ardoise.sources.tables import (
    CUSTOMER_KEYS,
    REFRESH_REQUESTS,
    STATEMENT_FILES,
    Table,
)

UNUSABLE_DOWNLOADS = Table(
    "unusable_downloads",
    "statement_id bigint, tenant_id bigint, request_id bigint, client_key string,"
    " fetched_at timestamp_ntz, file_path string, reason string",
    key=("statement_id",),
)

LANDED_FILES = Table(
    "landed_files",
    "file_path string, size_bytes bigint, status string, file_name string, path_key string,"
    " started_at timestamp_ntz",
)

FINAL_FAILURES = Table(
    "final_failures",
    "tenant_id bigint, request_id bigint, client_key string, attempts bigint, last_error string",
)


def request_dispatch(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate each raw request and return its job and period, or its rejection reason."""
    store = Store(spark, data_dir, store_dir)
    return requests.parse_requests(store.read(REFRESH_REQUESTS)).drop("requested_at")


def statement_worklist(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the downloads required by each accepted request, and which are still pending."""
    store = Store(spark, data_dir, store_dir)
    return requests.build_worklist(
        store.read(REFRESH_REQUESTS),
        store.read(CUSTOMER_KEYS),
        store.read(STATEMENT_FILES),
    )


def file_manifest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Validate each logged download and quarantine the unusable ones with a reason.

    The files present in the landing directory (by default ``downloads`` in the data directory)
    are also validated and listed in the ``landed_files`` table.
    """
    store = Store(spark, data_dir, store_dir)
    download_log = store.read(STATEMENT_FILES)
    landed_files = list_files(spark, landing_dir or default_landing_dir(store.data_dir))
    file_statuses = landed_files.select(
        "*", file_status().alias("status"), *parse_statement_path("file_path")
    )
    store.commit(
        Overwrite(UNUSABLE_DOWNLOADS, downloads.get_unusable_downloads(download_log)),
        Overwrite(LANDED_FILES, file_statuses),
    )
    return downloads.build_manifest(download_log)


def latest_statements(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest usable statement for each customer in the directory."""
    store = Store(spark, data_dir, store_dir)
    return downloads.get_latest_statements(
        store.read(CUSTOMER_KEYS), store.read(STATEMENT_FILES)
    )


def retry_outcomes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report which downloads succeeded or are due for a retry, and record permanent failures."""
    store = Store(spark, data_dir, store_dir)
    outcomes = materialize(downloads.compute_task_outcomes(store.read(STATEMENT_FILES)))
    store.commit(Overwrite(FINAL_FAILURES, outcomes.where("outcome = 'failed'")))
    return outcomes


def run_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Summarize each download run: successful and failed customers, rows parsed, and warnings."""
    store = Store(spark, data_dir, store_dir)
    download_log = store.read(STATEMENT_FILES, tenant_id)
    usable_ids = materialize(
        download_log.where(is_usable()).select("statement_id").distinct()
    )
    return downloads.compute_run_metrics(
        download_log, read_statements(store, usable_ids).reconciliation
    )


def statement_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each customer's statement periods into intervals to expose coverage gaps."""
    return downloads.compute_coverage_intervals(
        Store(spark, data_dir, store_dir).read(STATEMENT_FILES)
    )
