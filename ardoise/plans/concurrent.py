"""Concurrent refreshes of disjoint sets of pharmacies in a shared store.

These jobs are lock-free and never block. Each writes only to new directories, reserves its own row
ids, and commits on top of any concurrent commits for other pharmacies. A crashed job leaves only
files that no commit references, so it is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.plans.publishing import PUBLISHED_TABLES, STORE_TABLES, publish
from ardoise.plans.refresh import refresh_directories_and_ledgers
from ardoise.sources.pharmacies import Pharmacies
from ardoise.sources.store import Store
from ardoise.sources.tables import CLOSING_BALANCES, CUSTOMER_KEYS, LEDGER_ROWS

_PUBLISHED_METRICS = {
    "directory_count": (CUSTOMER_KEYS, "row_count"),
    "ledger_count": (LEDGER_ROWS, "row_count"),
    "closing_count": (CLOSING_BALANCES, "row_count"),
    "ledger_sum": (LEDGER_ROWS, "amount_sum"),
    "closing_sum": (CLOSING_BALANCES, "amount_sum"),
}


def concurrent_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_ids: list[int] | None = None,
    job_no: int = 0,
    jobs: int = 1,
) -> DataFrame:
    """Refresh and publish a subset of pharmacies, independently of jobs running for the others.

    The subset is either ``tenant_ids`` or the shard where ``tenant_id % jobs == job_no``. Returns
    the metrics of those pharmacies' published stores.
    """
    if not 0 <= job_no < jobs or (tenant_ids is not None and jobs > 1):
        raise ValueError("give either tenant_ids, or a job_no from 0 to below jobs")
    assigned_pharmacies = (
        Pharmacies((job_no,), jobs)
        if tenant_ids is None
        else Pharmacies(tuple(tenant_ids))
    )
    store = Store(spark, data_dir, store_dir, assigned_pharmacies)
    refresh_and_publish(store)
    return read_published_metrics(store)


def refresh_and_publish(store: Store) -> None:
    """Refresh the store's pharmacies, publishing after both the directory and statement stages."""
    publish(store, STORE_TABLES)
    refresh_directories_and_ledgers(store)


def read_published_metrics(store: Store) -> DataFrame:
    """Return one row per pharmacy with the counts and sums read back from its published store."""
    metric_columns = (
        F.max(F.when(F.col("table_name") == table.name, F.col(source_column))).alias(
            name
        )
        for name, (table, source_column) in _PUBLISHED_METRICS.items()
    )
    return store.read(PUBLISHED_TABLES).groupBy("tenant_id").agg(*metric_columns)
