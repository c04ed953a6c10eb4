"""Jobs that maintain and analyse the product lines of itemised accounts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.operators import products
from ardoise.operators.core.ranking import last_per_key
from ardoise.plans.publishing import publish_changes
from ardoise.sources.row_ids import claim_ids
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Append, Replace, Store, Upsert
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    LEDGER_ROWS,
    PRODUCT_BATCHES,
    PRODUCT_ROWS,
    Table,
)

log = logging.getLogger(__name__)

# Batches whose lines have been written, used to deduplicate redelivered batches.
INGESTED_BATCHES = Table(
    "taken_batches",
    "batch_id bigint, tenant_id bigint, nom string",
    key=("tenant_id", "batch_id"),
)

_BATCH_ORDER = ["made_at", "batch_id"]


def append_batches(
    store: Store, batches: DataFrame, scope: Column | None = None
) -> None:
    """Append the lines of batches not yet ingested, and apply the closing balances of all batches.

    For a materialized subset of batches, pass ``scope``, a pharmacy predicate that they all
    satisfy. Only their batch IDs and accounts are then looked up.
    """

    def read_existing(table: Table) -> DataFrame:
        if scope is None:
            return store.read(table)
        return store.snapshot(table).lookup(batches.select(*table.key)).where(scope)

    if new_columns := store.snapshot(PRODUCT_ROWS).missing_columns():
        log.info(
            "adding the columns %s to %s; earlier rows read as null",
            new_columns,
            PRODUCT_ROWS.name,
        )
    ingested = read_existing(INGESTED_BATCHES)
    closings = read_existing(CLOSING_BALANCES)
    new_batches = materialize(
        batches.dropDuplicates(["batch_id"]).join(ingested, "batch_id", "left_anti")
    )
    store.commit(
        lambda: Append(PRODUCT_ROWS, _build_new_lines(store, new_batches)),
        Append(INGESTED_BATCHES, new_batches),
        Upsert(CLOSING_BALANCES, _get_changed_closings(closings, batches)),
    )


def append_delivered_batches(store: Store) -> None:
    """Run ``append_batches`` on all delivered batches and publish the changes."""
    append_batches(store, store.read(PRODUCT_BATCHES))
    publish_changes(store, PRODUCT_ROWS, CLOSING_BALANCES)


def _build_new_lines(store: Store, batches: DataFrame) -> DataFrame:
    line_count = batches.agg(F.sum(F.array_size(F.array_compact("entries")))).first()[0]
    return products.assign_line_ids(
        batches, claim_ids(store, PRODUCT_ROWS, line_count or 0)
    )


def _get_changed_closings(existing: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the latest delivered balance, new or existing, per batch account where it changed."""
    candidate_balance = F.when(F.isnotnull("solde"), F.struct(*_BATCH_ORDER, "solde"))
    batches_by_account = batches.withColumnRenamed("solde_final", "solde").groupBy(
        *ACCOUNT_KEY
    )
    return (
        batches_by_account.agg(F.max(candidate_balance).alias("offer"))
        .join(existing, ACCOUNT_KEY, "left")
        .withColumn("newest", F.greatest("offer", "delivered"))
        .where(
            "newest IS NOT NULL AND NOT (newest <=> delivered AND newest.solde <=> solde)"
        )
        .selectExpr(*ACCOUNT_KEY, "newest.solde", "stated", "newest AS delivered")
    )


def product_append(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Append the delivered product lines, ingesting each batch once, and return the table.

    Lines written before the ``reference`` column was added are not rewritten and read as null in
    that column.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    append_delivered_batches(store)
    return products.with_origin(store.read(PRODUCT_ROWS))


def product_replace(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Replace each account's product lines with its latest batch, even if that batch is empty.

    Only that batch is marked as ingested; ``product_append`` can still add the others.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    up_to_date = (
        store.read(PRODUCT_ROWS)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max("batch_id").alias("batch_id"),
            F.expr(
                "count(batch_id) = count(*) AND min(batch_id) = max(batch_id) AS one_batch"
            ),
        )
        .where("one_batch")
    )
    latest_batches = last_per_key(
        store.read(PRODUCT_BATCHES), ACCOUNT_KEY, _BATCH_ORDER
    )
    pending_batches = materialize(
        latest_batches.join(up_to_date, [*ACCOUNT_KEY, "batch_id"], "left_anti")
    )
    store.commit(
        Replace(
            PRODUCT_ROWS, _build_new_lines(store, pending_batches), keys=pending_batches
        ),
        Upsert(INGESTED_BATCHES, pending_batches),
    )
    publish_changes(store, PRODUCT_ROWS)
    return products.with_origin(store.read(PRODUCT_ROWS))


def product_ledger_reconcile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each account's product lines with its ledger sales, by day."""
    store = Store(spark, data_dir, store_dir)
    return products.reconcile_with_sales(
        store.read(PRODUCT_ROWS), store.read(LEDGER_ROWS)
    )


def product_price_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the product lines whose prices, discount and total are inconsistent."""
    return products.find_price_errors(
        Store(spark, data_dir, store_dir).read(PRODUCT_ROWS)
    )


def top_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Return the top products by revenue for each pharmacy and year."""
    return products.rank_products_by_revenue(
        Store(spark, data_dir, store_dir).read(PRODUCT_ROWS), top
    )


def approx_frequent_products(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_percent: int = 1,
) -> DataFrame:
    """Name the products that are on a notable share of all lines, over all pharmacies."""
    lines = Store(spark, data_dir, store_dir).read(PRODUCT_ROWS)
    return products.find_frequent_products(lines, min_percent)


def product_associations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_baskets: int = 3,
) -> DataFrame:
    """Find products bought in the same sale and measure the strength of their association."""
    batches = Store(spark, data_dir, store_dir).read(PRODUCT_BATCHES)
    return products.compute_product_associations(batches, min_baskets)
