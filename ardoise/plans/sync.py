"""End-to-end sync of each pharmacy's store: fetch it, apply updates and republish it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.operators.core.blocks import assign_blocks_by_sampling, row_number, scan
from ardoise.operators.core.joins import skew_join
from ardoise.plans.directory import rebuild_directories
from ardoise.plans.ledger_changes import commit_ledger
from ardoise.plans.posting import POSTED_STATEMENTS
from ardoise.plans.products import INGESTED_BATCHES, append_batches
from ardoise.plans.publishing import (
    PUBLISHED_TABLES,
    STORE_TABLES,
    find_modified_copies,
    publish_changes,
    fetch,
    publish,
    get_tenants_with_table,
)
from ardoise.plans.refresh import refresh_accounts
from ardoise.sources.row_ids import claim_ids
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Replace, Store
from ardoise.sources.tables import (
    CLOSING_BALANCES,
    CUSTOMER_KEYS,
    LEDGER_ROWS,
    LISTING_PAGES,
    PHARMACIES,
    PRODUCT_BATCHES,
    PRODUCT_ROWS,
    STATEMENT_FILES,
    Table,
)


def store_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Apply directory, statement and product updates to each pharmacy's store, in that order.

    The store is published after each stage. Returns summary statistics for its tables, as read
    back after each publish.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    pharmacies = store.read(PHARMACIES).select("tenant_id")

    def read_tenant_rows(table: Table, salt_col: str) -> DataFrame:
        return _filter_by_tenants(store.read(table), pharmacies, salt_col)

    def publish_stage(stage: str, *changed_tables: Table) -> DataFrame:
        publish_changes(store, *changed_tables)
        return store.read(PUBLISHED_TABLES).withColumn("stage", F.lit(stage))

    publish(store, STORE_TABLES)
    synced_tables = sync_from_published(store)
    rebuild_directories(store, read_tenant_rows(LISTING_PAGES, "fetch_id"))
    reports = [publish_stage("directory", CUSTOMER_KEYS, *synced_tables)]
    refresh_accounts(
        store,
        read_tenant_rows(CUSTOMER_KEYS, "nom"),
        read_tenant_rows(STATEMENT_FILES, "statement_id"),
    )
    reports.append(publish_stage("statements", LEDGER_ROWS, CLOSING_BALANCES))
    append_batches(store, read_tenant_rows(PRODUCT_BATCHES, "batch_id"))
    reports.append(publish_stage("products", PRODUCT_ROWS, CLOSING_BALANCES))
    return (
        reduce(DataFrame.union, reports)
        .join(pharmacies, "tenant_id")
        .select(
            "tenant_id",
            "stage",
            "table_name",
            "row_count",
            "account_count",
            "amount_sum",
        )
    )


def _filter_by_tenants(
    rows: DataFrame, tenants: DataFrame, *salt_cols: str
) -> DataFrame:
    return skew_join(rows, tenants, ["tenant_id"], "left_semi", by=salt_cols)


def sync_from_published(store: Store) -> list[Table]:
    """Update the working tables to match their published copies; return the tables that differed.

    A missing copy is treated as empty.
    """
    fetched = {table: fetch(store, table) for table in STORE_TABLES}
    modified_copies = find_modified_copies(store, fetched)
    modified_names = {
        row.table_name
        for row in modified_copies.select("table_name").distinct().collect()
    }
    tables = [table for table in fetched if table.name in modified_names]
    changes = {}
    for table in tables:
        tenants = get_tenants_with_table(modified_copies, table)
        old_rows, new_rows = (
            materialize(_filter_by_tenants(rows, tenants, "nom", *table.row_id))
            for rows in (store.read(table), fetched[table])
        )
        new_rows = (
            _with_unique_ids(store, table, new_rows, old_rows)
            if table.row_id
            else new_rows
        )
        keys = materialize(old_rows.unionByName(new_rows).select(*table.key).distinct())
        changes[table] = Replace(table, new_rows, keys)
        # Reset the ingestion history, which describes the old rows and is invalid for the new ones.
        if table is LEDGER_ROWS:
            posted = _filter_by_tenants(store.read(POSTED_STATEMENTS), tenants, "nom")
            changes[POSTED_STATEMENTS] = Replace(
                POSTED_STATEMENTS, posted.limit(0), posted
            )
        elif table is PRODUCT_ROWS:
            old_batches = _filter_by_tenants(
                store.read(INGESTED_BATCHES), tenants, "batch_id"
            )
            new_batches = INGESTED_BATCHES.conform(
                new_rows.where("batch_id IS NOT NULL")
            ).distinct()
            changes[INGESTED_BATCHES] = Replace(
                INGESTED_BATCHES, new_batches, old_batches
            )
    if ledger_change := changes.pop(LEDGER_ROWS, None):
        commit_ledger(store, ledger_change.rows, ledger_change.keys, *changes.values())
    elif changes:
        store.commit(*changes.values())
    return tables


def _with_unique_ids(
    store: Store, table: Table, new_rows: DataFrame, old_rows: DataFrame
) -> DataFrame:
    """Return the fetched rows with globally unique row ids.

    A pharmacy may have added rows with arbitrary ids to its copy. If it has a duplicate id, or one
    it was never assigned, all of its rows get new ids, preserving the order within each account.
    """
    id_cols = ["tenant_id", "row_id"]
    tenants_to_renumber = materialize(
        new_rows.select(id_cols)
        .exceptAll(old_rows.select(id_cols))
        .select(id_cols[0])
        .distinct()
    )
    if tenants_to_renumber.isEmpty():
        return new_rows
    ordering_exprs = {
        "everyone": F.lit(0),
        "account": F.xxhash64(*table.key),
        "row_id": F.coalesce("row_id", F.lit(2**63 - 1)),
    }
    sort_cols = ["account", "row_id"]
    rows = materialize(
        _filter_by_tenants(new_rows, tenants_to_renumber, "row_id").withColumns(
            ordering_exprs
        )
    )
    blocks = assign_blocks_by_sampling(rows, ["everyone"], sort_cols)
    renumbered_rows = scan(
        blocks, ["everyone"], sort_cols, place=row_number()
    ).withColumn("row_id", F.col("place") + claim_ids(store, table, rows.count()))
    unchanged_rows = skew_join(
        new_rows, tenants_to_renumber, ["tenant_id"], "left_anti", by=["row_id"]
    )
    return materialize(
        unchanged_rows.unionByName(renumbered_rows.select(new_rows.columns))
    )
