"""Jobs that store customer history by customer key, alongside the tables keyed by name."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.operators.core.joins import materialize_if_shuffled, skew_join
from ardoise.operators.downloads import get_valid_periods
from ardoise.operators.history import merge_statement_history
from ardoise.operators.identity import check_migration_eligibility
from ardoise.operators.ledger_audits import summarize_account_data
from ardoise.plans.directory import read_lineages
from ardoise.plans.posting import read_statements
from ardoise.sources.scratch import materialize
from ardoise.sources.store import (
    Store,
    VerificationError,
    fingerprint,
    build_rewrite_change,
)
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    LEDGER_ROWS,
    PRODUCT_ROWS,
    STATEMENT_FILES,
    Table,
)

STITCHED_LEDGER = Table(
    "stitched_ledger",
    "statement_id bigint, line_no bigint, tenant_id bigint, client_key string, covered_from date,"
    " seq bigint, entry_date date, libelle string, total decimal(18,2), suppressed boolean,"
    " solde decimal(18,2)",
    key=("tenant_id",),
    row_id=("client_key", "covered_from", "seq"),
)

MISDATED_MOVEMENTS = Table(
    "misdated_movements",
    "statement_id bigint, line_no bigint, tenant_id bigint, client_key string, date_text string,"
    " libelle string, total decimal(18,2), reason string",
    key=("tenant_id",),
    row_id=("statement_id", "line_no"),
)


def _derive_migration_table(source: Table, prefix: str, column: str) -> Table:
    schema = f"{source.schema}, {column} string"
    row_id_columns = (column, "nom", *source.row_id)
    return Table(
        f"{prefix}_{source.name}", schema, key=("tenant_id",), row_id=row_id_columns
    )


# Maps each name-keyed table to its target tables for migrated rows and for held-back rows.
MIGRATION_TARGETS = {
    source: (
        _derive_migration_table(source, "keyed", "client_key"),
        _derive_migration_table(source, "held_back", "reason"),
    )
    for source in (LEDGER_ROWS, CLOSING_BALANCES, PRODUCT_ROWS)
}


def stitched_ledger(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Merge each customer's statements into one history, using the latest statement for each day.

    Movements with an invalid date, or one outside their statement's period, are written to
    ``misdated_movements``. The stored ledger is not modified.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    periods = materialize(get_valid_periods(store.read(STATEMENT_FILES)))
    history, misdated = merge_statement_history(
        periods, read_statements(store, periods)
    )
    store.commit(
        build_rewrite_change(STITCHED_LEDGER, history, tenant_id),
        build_rewrite_change(MISDATED_MOVEMENTS, misdated, tenant_id),
    )
    return store.read(STITCHED_LEDGER)


def account_key_migration(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Migrate each account's rows to its customer key, unless its ownership is uncertain.

    Ledger rows, closing balances and product lines are written to the keyed_* tables, or with a
    reason to the held_back_* tables. The name-keyed tables are not modified. Returns each account's
    migration status.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    sources = {table: store.read_once(table, tenant_id) for table in MIGRATION_TARGETS}
    accounts = materialize(
        check_migration_eligibility(
            summarize_account_data(*sources.values()), read_lineages(store, tenant_id)
        )
    )
    statuses = accounts.selectExpr(*ACCOUNT_KEY, "client_key", "status AS reason")

    changes, fingerprints = [], []
    for table, rows in sources.items():
        classified = skew_join(
            rows, statuses, ACCOUNT_KEY, "left", by=["nom", *table.row_id]
        )
        # Both splits are read once to verify and again to write; reuse one join for all four reads.
        classified = materialize_if_shuffled(
            classified.fillna("no_name", ["reason"]), statuses
        )
        splits = [
            classified.where("reason = 'moved'"),
            classified.where("reason <> 'moved'"),
        ]
        changes += [
            build_rewrite_change(*target, tenant_id)
            for target in zip(MIGRATION_TARGETS[table], splits)
        ]
        fingerprints += [
            df.agg(F.lit(table.name), *fingerprint(table.columns))
            for df in (rows, reduce(DataFrame.union, splits))
        ]
    if len(set(reduce(DataFrame.union, fingerprints).collect())) > len(sources):
        raise VerificationError(
            "the moved and held-back rows do not add up to the stored ones"
        )
    store.commit(*changes)
    return accounts
