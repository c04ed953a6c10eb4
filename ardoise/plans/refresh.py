"""Jobs that refresh the stored ledger and closing balances from downloaded statements."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.functions.dates import day_literal
from ardoise.functions.labels import CLASS_TOTAL_COLUMNS
from ardoise.operators import accounts, downloads
from ardoise.operators.core.joins import semi_join, skew_join
from ardoise.operators.ledger_audits import compare_with_statements
from ardoise.operators.requests import (
    parse_requests,
    get_single_customer_requests,
    build_single_customer_tasks,
    build_worklist,
)
from ardoise.period import Period
from ardoise.plans.directory import rebuild_directories
from ardoise.plans.downloads import UNUSABLE_DOWNLOADS
from ardoise.plans.posting import POSTED_STATEMENTS, StatementPosting, read_statements
from ardoise.plans.publishing import publish_changes, export_accounts
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Store, Upsert, account_filter
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    CUSTOMER_KEYS,
    LEDGER_ROWS,
    LISTING_PAGES,
    REFRESH_REQUESTS,
    STATEMENT_FILES,
    Table,
)

log = logging.getLogger(__name__)

_LEDGER_TABLES = (LEDGER_ROWS, CLOSING_BALANCES)

CUSTOMER_OUTCOMES = Table(
    "customer_outcomes",
    "tenant_id bigint, nom string, client_key string, outcome string, last_error string",
    key=("tenant_id", "nom"),
)


def refresh_accounts(
    store: Store,
    directory: DataFrame,
    download_log: DataFrame,
    words: DataFrame | None = None,
) -> DataFrame:
    """Post downloaded statements to the directory's accounts and record each customer's outcome.

    ``words`` defaults to the statement words in the data directory. Returns the accounts whose
    rows were replaced.
    """
    words_loader = None if words is None else lambda statements: words
    replaced = StatementPosting(
        store, directory, download_log, words=words_loader
    ).post(
        Upsert(UNUSABLE_DOWNLOADS, downloads.get_unusable_downloads(download_log)),
        Upsert(CUSTOMER_OUTCOMES, downloads.customer_outcomes(directory, download_log)),
    )
    if log.isEnabledFor(logging.INFO):
        outcomes = store.read(CUSTOMER_OUTCOMES).join(
            directory, ACCOUNT_KEY, "left_semi"
        )
        log.info(
            "customers by outcome: %s",
            dict(outcomes.groupBy("outcome").count().collect()),
        )
    return replaced


def refresh_directories_and_ledgers(store: Store) -> DataFrame:
    """Refresh and publish the customer directories, then the ledgers. Return the new directory."""
    rebuild_directories(store, store.read(LISTING_PAGES))
    directory = materialize(store.read(CUSTOMER_KEYS).drop("crawl_id"))
    publish_changes(store, CUSTOMER_KEYS)
    refresh_accounts(store, directory, store.read(STATEMENT_FILES))
    publish_changes(store, *_LEDGER_TABLES)
    return directory


def statement_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Replace each customer's ledger rows from their latest statement and return the ledger.

    A statement with no movements clears the account. Accounts with no statement are unchanged.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    refresh_accounts(store, store.read(CUSTOMER_KEYS), store.read(STATEMENT_FILES))
    publish_changes(store, *_LEDGER_TABLES)
    return accounts.get_sequenced_ledger(store.read(LEDGER_ROWS))


def named_customer_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
    nom: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Post the statements requested by customer name, leaving other accounts unchanged.

    The requested statement overwrites the account regardless of what was posted before. The
    optional arguments filter the requests by tenant, customer name or period.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    tasks = build_single_customer_tasks(
        store.read(REFRESH_REQUESTS), store.read(CUSTOMER_KEYS, nom=nom)
    )
    if start or end:
        period = Period.checked(start, end)
        tasks = tasks.where(
            (F.col("start_date") == day_literal(period.start))
            & (F.col("end_date") == day_literal(period.end))
        )
    tasks = materialize(tasks)
    balances_before = accounts.get_last_balances(store.read(LEDGER_ROWS, nom=nom))
    download_log = store.read(STATEMENT_FILES)
    scope = account_filter(tenant_id, nom)
    replaced = StatementPosting(
        store, tasks, download_log, downloads.TASK_KEYS, reload=True, scope=scope
    ).post()
    publish_changes(store, *_LEDGER_TABLES)
    balances_after = accounts.get_last_balances(store.read(LEDGER_ROWS, nom=nom))
    closing_balances = accounts.select_closing_balances(
        store.read(CLOSING_BALANCES, nom=nom), "closing"
    )
    return (
        replaced.join(
            tasks.select("request_id", "start_date", "end_date"), "request_id"
        )
        .select(*ACCOUNT_KEY, "request_id", "statement_id", "start_date", "end_date")
        .join(
            balances_before.selectExpr(*ACCOUNT_KEY, "row_count AS rows_deleted"),
            ACCOUNT_KEY,
            "left",
        )
        .join(
            balances_after.toDF(*ACCOUNT_KEY, "rows_inserted", "last_solde"),
            ACCOUNT_KEY,
            "left",
        )
        .join(closing_balances, ACCOUNT_KEY, "left")
        .fillna(0, ["rows_deleted", "rows_inserted"])
    )


def account_reload(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
    nom: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Reload accounts from their latest statement and export only those accounts.

    Use this after missing pages arrive. Reloads the account ``nom`` if given, otherwise every
    account named in a request. Returns the CSV records with each account's previous row count.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    target_accounts = store.read(CUSTOMER_KEYS, nom=nom)
    download_log = store.read(STATEMENT_FILES)
    if not nom:
        requested = (
            get_single_customer_requests(store.read(REFRESH_REQUESTS))
            .select(*ACCOUNT_KEY)
            .distinct()
        )
        target_accounts = materialize(
            target_accounts.join(requested, ACCOUNT_KEY, "left_semi")
        )

    def read_ledger(account_keys: DataFrame) -> DataFrame:
        rows = store.snapshot(LEDGER_ROWS).of(tenant_id, nom).near(account_keys).rows()
        return semi_join(rows, account_keys, ACCOUNT_KEY, by=["row_id"])

    balances_before = accounts.get_last_balances(read_ledger(target_accounts))
    posting = StatementPosting(
        store,
        target_accounts,
        download_log,
        reload=True,
        scope=account_filter(tenant_id, nom),
    )
    reloaded = materialize(
        posting.post()
        .join(balances_before, ACCOUNT_KEY, "left")
        .selectExpr(
            *ACCOUNT_KEY, "statement_id", "coalesce(row_count, 0) AS rows_before"
        )
    )
    publish_changes(store, *_LEDGER_TABLES)

    records = export_accounts(
        store, materialize(read_ledger(reloaded)), reloaded, csv_dir
    )
    return skew_join(records, reloaded, ACCOUNT_KEY, by=["line_no"]).select(
        *ACCOUNT_KEY, "line_no", "statement_id", "rows_before", "file_name", "csv_line"
    )


def statement_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    stopped_on: date = date(2025, 3, 1),
) -> DataFrame:
    """Refresh from files landed before ``stopped_on``, resume, and report what was reprocessed."""
    first_store = Store(spark, data_dir, store_dir)
    early_downloads = first_store.read(STATEMENT_FILES).where(
        F.col("landed_at") < day_literal(stopped_on)
    )
    refresh_accounts(first_store, first_store.read(CUSTOMER_KEYS), early_downloads)

    # Use a new Store so the second run sees only the state committed by the first.
    second_store = Store(spark, data_dir, first_store.root)
    posted_before = second_store.read(POSTED_STATEMENTS)
    reprocessed = refresh_accounts(
        second_store,
        second_store.read(CUSTOMER_KEYS),
        second_store.read(STATEMENT_FILES),
    )
    publish_changes(second_store, *_LEDGER_TABLES)

    outcome = (
        F.when(F.isnull("redone"), "skipped")
        .when(F.isnull("first_statement_id"), "loaded")
        .otherwise("replaced")
    )
    return (
        second_store.read(POSTED_STATEMENTS)
        .join(
            posted_before.selectExpr(
                *ACCOUNT_KEY, "statement_id AS first_statement_id"
            ),
            ACCOUNT_KEY,
            "left",
        )
        .join(
            reprocessed.selectExpr(*ACCOUNT_KEY, "true AS redone"), ACCOUNT_KEY, "left"
        )
        .join(
            accounts.get_last_balances(second_store.read(LEDGER_ROWS)),
            ACCOUNT_KEY,
            "left",
        )
        .select(
            *ACCOUNT_KEY,
            "first_statement_id",
            "statement_id",
            outcome.alias("outcome"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            F.col("balance").alias("last_solde"),
        )
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Refresh the directories, then the ledgers, and return an account summary per customer."""
    store = Store(spark, data_dir, store_dir, tenant_id)
    directory = refresh_directories_and_ledgers(store)

    join_keys = [*ACCOUNT_KEY, "client_key"]
    posted = store.read(POSTED_STATEMENTS).select(*join_keys, "statement_id")
    summary = accounts.compute_account_summary(store.read(LEDGER_ROWS))
    return (
        directory.join(posted, join_keys, "left")
        .join(summary.drop("opening_recomputed"), ACCOUNT_KEY, "left")
        .join(
            accounts.select_closing_balances(store.read(CLOSING_BALANCES)),
            ACCOUNT_KEY,
            "left",
        )
        .fillna(0, ["row_count", *CLASS_TOTAL_COLUMNS])
    )


def requested_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Process all accepted requests, directories first, and return the result of each.

    ``customers`` counts the customers a request covers, ``delivered`` those with a delivered
    statement, and ``posted`` those whose statement was the latest and was posted. Data outside the
    requests is unchanged.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    requests = store.read(REFRESH_REQUESTS)
    parsed_requests = parse_requests(requests).select(
        "request_id", "tenant_id", "job", "status"
    )
    directory_requests = parsed_requests.where("job = 'directory' AND status = 'ok'")
    rebuild_directories(store, store.read(LISTING_PAGES), only=directory_requests)

    download_log = store.read(STATEMENT_FILES)
    directory = materialize(store.read(CUSTOMER_KEYS))
    tasks = materialize(build_worklist(requests, directory, download_log))
    is_done = F.col("status") == "done"
    posting = StatementPosting(
        store, tasks.where(is_done), download_log, downloads.TASK_KEYS
    )
    replaced = posting.post(
        Upsert(UNUSABLE_DOWNLOADS, downloads.get_unusable_downloads(download_log))
    )
    publish_changes(store, CUSTOMER_KEYS, *_LEDGER_TABLES)

    task_counts = tasks.groupBy("request_id").agg(
        F.count("*").alias("customers"), F.count_if(is_done).alias("delivered")
    )
    posted_counts = replaced.groupBy("request_id").agg(F.count("*").alias("posted"))
    return (
        parsed_requests.join(task_counts, "request_id", "left")
        .join(posted_counts, "request_id", "left")
        .fillna(0)
    )


def closing_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Upsert only the closing balances, keeping the stored value when a statement has none."""
    store = Store(spark, data_dir, store_dir, tenant_id)
    existing = store.read(CLOSING_BALANCES).selectExpr(
        *ACCOUNT_KEY, "true AS was_stored"
    )
    directory = store.read(CUSTOMER_KEYS)
    download_log = store.read(STATEMENT_FILES)
    upserted = StatementPosting(store, directory, download_log).post_closings()
    publish_changes(store, CLOSING_BALANCES)

    outcome = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(F.isnull("statement_id"), "kept")
        .otherwise("replaced")
    )
    return (
        store.read(CLOSING_BALANCES)
        .join(existing, ACCOUNT_KEY, "left")
        .join(upserted, ACCOUNT_KEY, "left")
        .select(*ACCOUNT_KEY, "solde", "statement_id", outcome.alias("outcome"))
    )


def refresh_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview the changes a statement refresh would make to each account (dry run)."""
    store = Store(spark, data_dir, store_dir)
    latest = downloads.get_latest_statements(
        store.read(CUSTOMER_KEYS), store.read(STATEMENT_FILES)
    )
    latest_usable = materialize(
        latest.where("usable_count > 0").select(*ACCOUNT_KEY, "statement_id")
    )
    statements = read_statements(store, latest_usable)
    return compare_with_statements(store.read(LEDGER_ROWS), latest_usable, statements)
