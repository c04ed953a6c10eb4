"""Streaming jobs that incrementally update ledgers, product lines and account totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.functions.labels import CLASS_TOTAL_COLUMNS, class_total_aggregates
from ardoise.functions.money import money_sum
from ardoise.operators.accounts import last_balance_agg, select_closing_balances
from ardoise.operators.core.joins import semi_join
from ardoise.operators.downloads import get_unusable_downloads
from ardoise.plans.downloads import UNUSABLE_DOWNLOADS
from ardoise.plans.ledger_changes import CHANGE_SCHEMA, get_changes_dir, release_changes
from ardoise.plans.posting import POSTED_STATEMENTS, StatementPosting
from ardoise.plans.products import INGESTED_BATCHES, append_batches
from ardoise.plans.publishing import publish_changes
from ardoise.sources.store import Replace, Store, Upsert
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    CUSTOMER_KEY,
    CUSTOMER_KEYS,
    LEDGER_ROWS,
    PRODUCT_BATCHES,
    PRODUCT_ROWS,
    STATEMENT_FILES,
    Table,
)
from ardoise.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_available_batches,
    read_file_stream,
    commit_stream_state,
    batch_tenant_filter,
    merge_with_retry,
)

ACCOUNT_TOTALS = Table(
    "account_totals",
    "tenant_id bigint, nom string, row_count bigint, total_sales decimal(28,2),"
    " total_payments decimal(28,2), total_credits decimal(28,2), total_returns decimal(28,2),"
    " last_row_id bigint, balance decimal(18,2)",
    key=("tenant_id", "nom"),
)


def stream_statement_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Post statements as their downloads are logged and return a summary per account."""
    store = Store(spark, data_dir, store_dir)
    log_stream = read_table_stream(store, STATEMENT_FILES, files_per_batch)
    run_available_batches(
        store,
        "statement_refresh",
        log_stream,
        lambda batch_df: merge_with_retry(store, batch_df, _post_downloads),
    )

    ledger_totals = (
        store.read(LEDGER_ROWS)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            money_sum("total").alias("total_sum"),
            last_balance_agg().alias("last_solde"),
        )
    )
    return (
        store.read(POSTED_STATEMENTS)
        .select(*ACCOUNT_KEY, "statement_id")
        .join(ledger_totals, ACCOUNT_KEY, "full")
        .join(
            select_closing_balances(store.read(CLOSING_BALANCES), "closing"),
            ACCOUNT_KEY,
            "full",
        )
        .fillna(0, ["row_count", "total_sum"])
    )


def _post_downloads(store: Store, downloads: DataFrame) -> None:
    tenant_filter = batch_tenant_filter(downloads)
    directory = store.read(CUSTOMER_KEYS).where(tenant_filter)
    matched_entries = semi_join(
        directory, downloads.select(CUSTOMER_KEY).distinct(), CUSTOMER_KEY, by=["nom"]
    )
    posting = StatementPosting(store, matched_entries, downloads, scope=tenant_filter)
    posting.post(Upsert(UNUSABLE_DOWNLOADS, get_unusable_downloads(downloads)))
    publish_changes(store, LEDGER_ROWS, CLOSING_BALANCES, among=downloads)


def stream_product_append(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each product batch exactly once and return a summary of the affected accounts."""
    store = Store(spark, data_dir, store_dir)
    product_stream = read_table_stream(store, PRODUCT_BATCHES, files_per_batch)
    run_available_batches(
        store,
        "product_append",
        product_stream,
        lambda batch_df: merge_with_retry(store, batch_df, _append_product_batches),
    )

    batch_counts = (
        store.read(INGESTED_BATCHES)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.count("*").alias("batch_count"))
    )
    line_totals = (
        store.read(PRODUCT_ROWS)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("batch_id").alias("appended_rows"),
            F.count("*").alias("row_count"),
            money_sum("total").alias("total_sum"),
        )
    )
    return (
        batch_counts.join(line_totals, ACCOUNT_KEY, "left")
        .join(
            select_closing_balances(store.read(CLOSING_BALANCES), "closing"),
            ACCOUNT_KEY,
            "left",
        )
        .fillna(0, ["appended_rows", "row_count", "total_sum"])
    )


def _append_product_batches(store: Store, batches: DataFrame) -> None:
    append_batches(store, batches, batch_tenant_filter(batches))
    publish_changes(store, PRODUCT_ROWS, CLOSING_BALANCES, among=batches)


def stream_account_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each account's totals and balance as ledger rows arrive or are posted by other jobs.

    The stateful aggregation sums two sources: input ledger rows and the signed deltas that every
    job writes to ``ledger_changes``. A row counts until a job replaces it, whenever it arrives.
    """
    store = Store(spark, data_dir, store_dir)
    release_changes(store)
    change_stream = read_file_stream(
        spark, CHANGE_SCHEMA, f"{get_changes_dir(store)}/*", files_per_batch
    )
    events = read_table_stream(store, LEDGER_ROWS, files_per_batch).unionByName(
        change_stream.select(*ACCOUNT_KEY, F.struct("*").alias("change")),
        allowMissingColumns=True,
    )

    def merge_totals(running_sums: DataFrame) -> None:
        totals = _compute_account_totals(running_sums).where("row_count > 0")
        commit_stream_state(store, Replace(ACCOUNT_TOTALS, totals, keys=running_sums))

    run_available_batches(
        store, ACCOUNT_TOTALS.name, _aggregate_running_sums(events), merge_totals
    )
    return store.read(ACCOUNT_TOTALS)


def _aggregate_running_sums(events: DataFrame) -> DataFrame:
    return events.groupBy(*ACCOUNT_KEY).agg(
        F.sum(F.coalesce("change.row_count", F.lit(1))).alias("row_count"),
        *class_total_aggregates(),
        *(
            money_sum(f"change.{name}").alias(f"changed_{name}")
            for name in CLASS_TOTAL_COLUMNS
        ),
        F.max("row_id").alias("row_id"),
        last_balance_agg().alias("solde"),
        # Only an account's first change can retract input rows; later ones retract posted rows.
        F.min_by("change.withdrawn_id", "change.version").alias("withdrawn_id"),
        F.max_by("change.last.row_id", "change.version").alias("posted_id"),
        F.max_by("change.last.solde", "change.version").alias("posted_solde"),
    )


def _compute_account_totals(running_sums: DataFrame) -> DataFrame:
    max_superseded_id = F.greatest("withdrawn_id", "posted_id")
    is_input_row_latest = F.coalesce(
        F.col("row_id") > max_superseded_id, F.isnotnull("row_id")
    )
    return running_sums.withColumns(
        {
            **{
                name: F.col(name) + F.col(f"changed_{name}")
                for name in CLASS_TOTAL_COLUMNS
            },
            "last_row_id": F.when(is_input_row_latest, F.col("row_id")).otherwise(
                F.col("posted_id")
            ),
            "balance": F.when(is_input_row_latest, F.col("solde")).otherwise(
                F.col("posted_solde")
            ),
        }
    )
