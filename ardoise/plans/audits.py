"""Data quality checks for the stored ledger, and a job that repairs its balances."""

from pyspark.sql import DataFrame, SparkSession

from ardoise.operators import ledger_audits
from ardoise.operators.sales import find_outlier_sales
from ardoise.plans.ledger_changes import commit_ledger
from ardoise.plans.publishing import publish_changes
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Store
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    CUSTOMER_KEYS,
    LEDGER_ROWS,
    PRODUCT_ROWS,
    Table,
)

REBALANCED_LEDGER = Table(
    "rebalanced_ledger",
    "row_id bigint, tenant_id bigint, nom string, date_text string, reference string,"
    " libelle string, total decimal(18,2), solde decimal(28,2), statement_id bigint,"
    " seq bigint, suppressed boolean, changed boolean",
)


def stored_closing_reconcile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each account's last ledger balance with its stored closing balance."""
    store = Store(spark, data_dir, store_dir)
    return ledger_audits.reconcile_closings(
        store.read(LEDGER_ROWS), store.read(CLOSING_BALANCES)
    )


def orphan_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find orphaned data stored under customer names that are no longer in the directory."""
    store = Store(spark, data_dir, store_dir)
    tables = (CUSTOMER_KEYS, LEDGER_ROWS, CLOSING_BALANCES, PRODUCT_ROWS)
    return ledger_audits.find_orphan_accounts(*map(store.read, tables))


def ledger_rebalance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    adopt: bool = False,
) -> DataFrame:
    """Recompute the stored ledger under the current rules when source statements are unavailable.

    The result is written to ``rebalanced_ledger``. If ``adopt`` is set, it also replaces the ledger.
    """
    store = Store(spark, data_dir, store_dir)
    ledger = store.read_once(LEDGER_ROWS)
    rebalanced = store.save(REBALANCED_LEDGER, ledger_audits.recompute_balances(ledger))
    if adopt:
        commit_ledger(
            store, rebalanced, materialize(rebalanced.select(ACCOUNT_KEY).distinct())
        )
        publish_changes(store, LEDGER_ROWS)
    return rebalanced.selectExpr(
        "row_id",
        *ACCOUNT_KEY,
        "total AS new_total",
        "suppressed",
        "solde AS new_solde",
        "changed",
    )


def duplicate_movements(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find duplicate movements in the ledger."""
    return ledger_audits.find_duplicate_movements(
        Store(spark, data_dir, store_dir).read(LEDGER_ROWS)
    )


def label_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the labels in use, to identify those that the totals omit or double-count."""
    return ledger_audits.build_label_catalog(
        Store(spark, data_dir, store_dir).read(LEDGER_ROWS)
    )


def unusual_movements(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_sales: int = 8,
    spreads: int = 6,
) -> DataFrame:
    """Find sales more than ``spreads`` median absolute deviations above their account's median."""
    ledger = Store(spark, data_dir, store_dir).read_once(LEDGER_ROWS)
    return find_outlier_sales(ledger, min_sales, spreads)
