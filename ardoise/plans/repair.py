"""Reconcile the pharmacies' published stores with their source and repair any that differ.

Digests are compared hierarchically. One pass over each side identifies the mismatched copies, and
only those are read again. Within them, digests are compared per bucket of accounts, then per stripe
(a hash bucket of an account's rows). Only rows in mismatched stripes are compared individually,
using a hash of all columns.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.operators.core.digests import find_mismatched_rows, row_hash
from ardoise.operators.core.joins import semi_join
from ardoise.plans.publishing import (
    COPY_KEYS,
    STORE_TABLES,
    find_stale_copies,
    fetch,
    get_tenants_with_table,
    write_copies,
)
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Store, run_concurrently
from ardoise.sources.tables import Table

# Number of account buckets per copy, and of row stripes per account.
_BUCKETS, _STRIPES = 16, 1024
_DIGEST_LEVELS = ([*COPY_KEYS, "bucket"], ["account", "stripe"])
_GROUP_KEYS = [*COPY_KEYS, "nom"]


def store_repair(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Report accounts whose published rows differ from the source and rewrite the affected copies.

    Returns ``missing_rows``, ``extra_rows`` and ``rows_after`` (the post-repair row count) per
    tenant, table and customer name. A modified row counts as both missing and extra. Missing or
    unreadable files are treated as empty. New copies are verified before they are committed. With
    ``dry_run``, nothing is written.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    stale_copies = find_stale_copies(store, STORE_TABLES, read_back=True)
    discrepancies = materialize(find_account_discrepancies(store, stale_copies))
    if not dry_run:
        write_copies(store, stale_copies)

    rows_after = _read_hashed_rows(store, stale_copies, _read_published_hashes).select(
        *_GROUP_KEYS, F.lit(1).alias("rows_after")
    )
    metric_cols = ("missing_rows", "extra_rows", "rows_after")
    # Union and aggregate instead of joining, so that rows with a null name also match.
    return (
        discrepancies.unionByName(rows_after, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .where("missing_rows IS NOT NULL")
        .fillna(0, ["rows_after"])
    )


def find_account_discrepancies(store: Store, copies: DataFrame) -> DataFrame:
    """Count the missing and extra rows per account in ``copies``, relative to the source."""
    surplus = F.col("surplus")
    return (
        find_mismatched_rows(
            materialize(
                _read_hashed_rows(
                    store, copies, _read_published_hashes, _read_source_hashes
                )
            ),
            _DIGEST_LEVELS,
        )
        .groupBy(*_GROUP_KEYS, "hash")
        .agg(F.sum("sign").alias("surplus"))
        .where(surplus != 0)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(F.greatest(-surplus, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(surplus, F.lit(0))).alias("extra_rows"),
        )
    )


def _read_hashed_rows(store: Store, copies: DataFrame, *readers: Callable) -> DataFrame:
    """Union the row hashes of ``copies`` across tables; ``sign`` is 1 (published) or -1 (source)."""
    read_tasks = [
        partial(reader, store, table, copies)
        for table in STORE_TABLES
        for reader in readers
    ]
    return reduce(DataFrame.union, run_concurrently(store.spark, call, read_tasks))


def _read_published_hashes(store: Store, table: Table, copies: DataFrame) -> DataFrame:
    rows = fetch(
        store, table, among=get_tenants_with_table(copies, table), skip_unreadable=True
    )
    return _to_signed_hashes(table, rows, 1)


def _read_source_hashes(store: Store, table: Table, copies: DataFrame) -> DataFrame:
    tenants = get_tenants_with_table(copies, table)
    rows = store.snapshot(table).of(store.pharmacies).near(tenants).rows()
    return _to_signed_hashes(
        table, semi_join(rows, tenants, ["tenant_id"], by=["nom", *table.row_id]), -1
    )


def _to_signed_hashes(table: Table, rows: DataFrame, sign: int) -> DataFrame:
    return rows.withColumns(
        {"hash": row_hash(table.columns), "account": row_hash(["nom"])}
    ).select(
        "tenant_id",
        F.lit(table.name).alias("table_name"),
        "nom",
        F.pmod("account", F.lit(_BUCKETS)).alias("bucket"),
        "account",
        F.pmod("hash", F.lit(_STRIPES)).alias("stripe"),
        "hash",
        F.lit(sign).alias("sign"),
    )
