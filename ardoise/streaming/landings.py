"""Streaming jobs that consume the download log and statement words, in either arrival order.

Stateful operators deduplicate log rows and count each statement's words (``word_counts``), so a
micro-batch contains only statements with new data. Either input can be arbitrarily late, so the two
are joined through state tables in the store, where each batch looks up only its own statements.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.operators.accounts import get_sequenced_ledger
from ardoise.operators.core.joins import semi_join
from ardoise.operators.downloads import get_unusable_downloads
from ardoise.operators.landings import (
    validate_landed_statements,
    with_affected_accounts,
)
from ardoise.operators.lines import STATEMENT_KEYS
from ardoise.plans.downloads import UNUSABLE_DOWNLOADS
from ardoise.plans.posting import StatementPosting
from ardoise.plans.publishing import STORE_TABLES, publish_changes, fetch, publish
from ardoise.session import get_rocksdb_session
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Replace, Store, Upsert
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    CUSTOMER_KEY,
    CUSTOMER_KEYS,
    LEDGER_ROWS,
    STATEMENT_FILES,
    STATEMENT_WORDS,
    Table,
)
from ardoise.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_available_batches,
    commit_stream_state,
    batch_tenant_filter,
    merge_with_retry,
)
from ardoise.streaming.word_counts import BLOCK_COUNTS_SCHEMA, stream_block_counts

# If a batch's statements span more files than this, scan all words instead of filtering by path.
MAX_NAMED_FILES = 20_000

LANDING_FINDINGS = Table(
    "landing_findings",
    "statement_id bigint, nom string, tenant_id bigint, client_key string, finding string,"
    " word_count bigint, missing_pages bigint, rows_at_stake bigint",
    key=("statement_id",),
    row_id=("nom",),
)


def _get_state_tables(stream_name: str) -> tuple[Table, Table]:
    """Return a stream's download log table (keyed by customer and statement) and word count table."""
    return (
        Table(
            f"{stream_name}_log",
            STATEMENT_FILES.schema,
            key=(*CUSTOMER_KEY, *STATEMENT_KEYS),
        ),
        Table(
            f"{stream_name}_blocks", BLOCK_COUNTS_SCHEMA, key=(*STATEMENT_KEYS, "block")
        ),
    )


# These gain a layer with every batch. Declaring them here lets them be read and compacted by name.
POSTING_LOG, POSTING_BLOCKS = _get_state_tables("post_and_publish")
RECONCILING_LOG, RECONCILING_BLOCKS = _get_state_tables("landing_reconcile")


class _BatchScope(NamedTuple):
    """The statements in a micro-batch, their customers, and all downloads for those customers."""

    statements: DataFrame
    customers: DataFrame
    downloads: DataFrame


class LandingState:
    """The download log rows and word counts that one stream has ingested so far."""

    def __init__(self, store: Store, name: str):
        self._store, self._name = store, name
        self._log, self._blocks = _get_state_tables(name)

    def follow(
        self, files_per_batch: int, handler: Callable[[_BatchScope], None]
    ) -> None:
        """Consume both streams, persisting each batch before passing its scope to ``handler``."""
        source = Store(get_rocksdb_session(self._store.spark), self._store.data_dir)
        log_stream = read_table_stream(
            source, STATEMENT_FILES, files_per_batch
        ).dropDuplicates(STATEMENT_KEYS)
        counts_stream = stream_block_counts(
            read_table_stream(source, STATEMENT_WORDS, files_per_batch)
        )

        def process_batch(batch_df: DataFrame) -> None:
            if not batch_df.isEmpty():
                handler(self._record(batch_df))

        # A checkpoint is compatible with only one state schema, so its name identifies the schema.
        checkpoint_name = f"{self._name}_deliveries"
        run_available_batches(
            self._store,
            checkpoint_name,
            log_stream.unionByName(counts_stream, allowMissingColumns=True),
            process_batch,
        )

    def blocks_of(self, statements: DataFrame) -> DataFrame:
        """Return the counts per page block for the given statements."""
        return self._store.snapshot(self._blocks).lookup(
            statements.select(STATEMENT_KEYS)
        )

    def files_of(self, statements: DataFrame) -> DataFrame:
        """Read words only from the files containing the statements, up to ``MAX_NAMED_FILES``."""
        words = self._store.read(STATEMENT_WORDS)
        files = self.blocks_of(statements).select(F.explode("files")).distinct()
        paths = [path for (path,) in files.take(MAX_NAMED_FILES + 1)]
        if len(paths) > MAX_NAMED_FILES:
            return words
        return words.where(F.col("_metadata.file_path").isin(paths))

    def _record(self, batch_df: DataFrame) -> _BatchScope:
        commit_stream_state(
            self._store,
            Upsert(self._log, batch_df.where("block IS NULL")),
            Upsert(self._blocks, batch_df.where("block IS NOT NULL")),
        )
        log_snapshot = self._store.snapshot(self._log)
        statements = materialize(batch_df.select(STATEMENT_KEYS).distinct())
        customers = materialize(
            log_snapshot.lookup(statements).select(CUSTOMER_KEY).distinct()
        )
        return _BatchScope(
            statements, customers, materialize(log_snapshot.lookup(customers))
        )


def _get_directory_entries(store: Store, customers: DataFrame) -> DataFrame:
    directory = store.read(CUSTOMER_KEYS).where(batch_tenant_filter(customers))
    return semi_join(directory, customers, CUSTOMER_KEY, by=["nom"])


def stream_post_and_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Post statements as their pages and log rows arrive, and keep published stores up to date.

    An account is reposted whenever more of its statement arrives, and a closing balance parsed
    incorrectly from a partial statement is reverted. Returns the published ledgers, with each
    closing balance as a row with ``seq`` 0.
    """
    store = Store(spark, data_dir, store_dir)
    landing_state = LandingState(store, "post_and_publish")

    def post_batch(
        batch_scope: _BatchScope, target_store: Store, customers: DataFrame
    ) -> None:
        if customers.isEmpty():
            return
        posting = StatementPosting(
            target_store,
            _get_directory_entries(target_store, customers),
            batch_scope.downloads,
            scope=batch_tenant_filter(customers),
            words=landing_state.files_of,
            revised=batch_scope.statements,
        )
        posting.post(
            Upsert(UNUSABLE_DOWNLOADS, get_unusable_downloads(batch_scope.downloads))
        )
        publish_changes(target_store, LEDGER_ROWS, CLOSING_BALANCES, among=customers)

    publish(store, STORE_TABLES)
    landing_state.follow(
        files_per_batch,
        lambda batch_scope: merge_with_retry(
            store, batch_scope.customers, partial(post_batch, batch_scope)
        ),
    )

    ledger = get_sequenced_ledger(materialize(fetch(store, LEDGER_ROWS))).drop(
        "statement_id"
    )
    closing_balances = fetch(store, CLOSING_BALANCES).selectExpr(
        *ACCOUNT_KEY, "0L AS seq", "solde"
    )
    return ledger.unionByName(closing_balances, allowMissingColumns=True)


def stream_landing_reconcile(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Reconcile the download log with the landed words and report the affected accounts.

    Open findings are stored in landing_findings: words with no log row (``unlogged``) or from an
    unusable download (``not_usable``), and usable downloads with ``no_words`` or ``lost_pages``.
    Late-arriving rows update or retract findings, regardless of the delay.
    """
    store = Store(spark, data_dir, store_dir)
    landing_state = LandingState(store, "landing_reconcile")

    def reconcile_batch(batch_scope: _BatchScope) -> None:
        # A newer download supersedes older ones for the customer's accounts, so revalidate them all.
        statement_keys = materialize(
            batch_scope.statements.union(
                batch_scope.downloads.select(STATEMENT_KEYS)
            ).distinct()
        )
        findings = with_affected_accounts(
            materialize(
                validate_landed_statements(
                    batch_scope.downloads, landing_state.blocks_of(statement_keys)
                )
            ),
            _get_directory_entries(store, batch_scope.customers),
            batch_scope.downloads,
            store.snapshot(LEDGER_ROWS).near(batch_scope.customers).rows(),
        )
        commit_stream_state(store, Replace(LANDING_FINDINGS, findings, statement_keys))

    landing_state.follow(files_per_batch, reconcile_batch)
    return store.read(LANDING_FINDINGS)
