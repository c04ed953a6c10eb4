"""Commit ledger updates and publish them to a change feed.

Every change is also written to ``ledger_changes`` in the store, a plain Parquet directory that a
file stream can read. It gets one row per account, holding the totals of the new rows minus those of
the old. The rows are staged as a draft, the commit records the draft's name, and only then is the
draft moved into the feed. A failed commit therefore publishes nothing, and a committed draft left
behind by a crash is published later.
"""

from collections.abc import Callable
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.functions.labels import class_total_aggregates
from ardoise.operators.core.joins import semi_join
from ardoise.sources.files import HadoopFileSystem
from ardoise.sources.pharmacies import ALL_PHARMACIES
from ardoise.sources.store import Append, Overwrite, Replace, Store
from ardoise.sources.tables import ACCOUNT_KEY, LEDGER_ROWS, Table

# ``last`` is the account's last row after the change; ``withdrawn_id`` is its previous last row ID.
CHANGE_SCHEMA = (
    "tenant_id bigint, nom string, version int, row_count bigint, total_sales decimal(28,2),"
    " total_payments decimal(28,2), total_credits decimal(28,2), total_returns decimal(28,2),"
    " last struct<row_id bigint, solde decimal(18,2)>, withdrawn_id bigint"
)

COMMITTED_DRAFTS = Table("committed_ledger_changes", "draft string")


def get_changes_dir(store: Store) -> str:
    """Return the change feed directory, which has one subdirectory per change."""
    return f"{store.root}/ledger_changes"


def commit_ledger(
    store: Store,
    rows: DataFrame | Callable[[], DataFrame],
    accounts: DataFrame,
    *extra_changes: Append | Callable[[], Append],
) -> dict[str, int]:
    """Replace all ledger rows of ``accounts`` with ``rows``, in one commit with ``extra_changes``.

    Both DataFrames must be materialized. If ``rows`` is a callable, it is evaluated while the other
    changes are being written. A small change is written incrementally. Once accumulated changes
    make up a large share of the ledger, it is compacted so that readers scan few superseded rows.
    Only jobs with exclusive access to all pharmacies compact the ledger.
    """
    if accounts.isEmpty():
        return store.commit(*extra_changes)
    ledger = store.snapshot(LEDGER_ROWS).of(store.pharmacies)
    drafts_dir = _get_drafts_dir(store)
    draft_id = uuid4().hex
    compute_rows = cache(rows) if callable(rows) else lambda: rows
    lock = Lock()

    def get_new_rows() -> DataFrame:
        with lock:
            return LEDGER_ROWS.conform(compute_rows())

    def build_ledger_change() -> Append:
        if store.pharmacies == ALL_PHARMACIES and ledger.is_outgrown_by(get_new_rows()):
            return Overwrite(
                LEDGER_ROWS, ledger.rows(without=accounts).union(get_new_rows())
            )
        return Replace(LEDGER_ROWS, get_new_rows(), accounts)

    def stage_draft() -> Append:
        old_rows = semi_join(
            ledger.near(accounts).rows(), accounts, ACCOUNT_KEY, by=["row_id"]
        )
        _compute_account_deltas(
            old_rows, get_new_rows(), store.version + 1
        ).write.parquet(f"{drafts_dir}/{draft_id}")
        return Append(
            COMMITTED_DRAFTS, store.spark.sql("SELECT ? AS draft", [draft_id])
        )

    row_counts = store.commit(build_ledger_change, stage_draft, *extra_changes)
    release_changes(store, draft_id)
    return row_counts


def release_changes(store: Store, *committed_ids: str) -> None:
    """Move all committed drafts into the change feed; ``committed_ids`` need no commit lookup."""
    fs = HadoopFileSystem(store.spark, store.root)
    if unconfirmed_ids := set(fs.names_in(_get_drafts_dir(store))) - set(committed_ids):
        confirmed = store.read(COMMITTED_DRAFTS).where(
            F.col("draft").isin(unconfirmed_ids)
        )
        committed_ids += tuple(row.draft for row in confirmed.collect())
    for draft_id in committed_ids:
        fs.move_once(
            f"{_get_drafts_dir(store)}/{draft_id}",
            f"{get_changes_dir(store)}/{draft_id}",
        )


def _get_drafts_dir(store: Store) -> str:
    return f"{store.root}/_drafts/ledger_changes"


def _compute_account_deltas(
    old_rows: DataFrame, new_rows: DataFrame, version: int
) -> DataFrame:
    signed_rows = old_rows.withColumn("sign", F.lit(-1)).unionByName(
        new_rows.withColumn("sign", F.lit(1))
    )
    is_new = F.col("sign") > 0
    return (
        signed_rows.withColumn(
            "total", F.when(is_new, F.col("total")).otherwise(-F.col("total"))
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.lit(version).alias("version"),
            F.sum("sign").alias("row_count"),
            *class_total_aggregates(),
            F.max(F.when(is_new, F.col("row_id"))).alias("row_id"),
            F.max_by("solde", F.when(is_new, F.col("row_id"))).alias("solde"),
            F.max(F.when(~is_new, F.col("row_id"))).alias("withdrawn_id"),
        )
        .withColumn("last", F.when(F.isnotnull("row_id"), F.struct("row_id", "solde")))
        .drop("row_id", "solde")
    )
