"""Post statements to the stored ledger. Shared by all batch and streaming refreshes.

An account gets its rows from its latest statement, and its closing balance from the latest
statement that has one. The store tracks the source of both. Posting therefore reads only statements
that can change something, and is idempotent and independent of download order and batching.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.functions.downloads import FETCH_ORDER_COLUMNS, fetch_order_key, is_usable
from ardoise.operators.core.blocks import reserve_id_ranges
from ardoise.operators.core.joins import (
    scan_filter,
    semi_join,
    skew_join,
    prefilter_rows,
)
from ardoise.operators.core.ranking import last_per_key
from ardoise.operators.core.sizes import fits_broadcast
from ardoise.operators.lines import STATEMENT_KEYS
from ardoise.operators.statements import ParsedStatements, find_section_bounds
from ardoise.plans.ledger_changes import commit_ledger
from ardoise.plans.statements import BALANCE_WARNINGS, REJECTED_LINES, log_warnings
from ardoise.sources.row_ids import claim_ids
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Append, Replace, Store, Upsert
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    CUSTOMER_KEY,
    LEDGER_ROWS,
    STATEMENT_WORDS,
    Table,
)

# The currently posted statement for each account. It is committed together with the ledger, so it
# also serves as the checkpoint from which an interrupted run resumes.
POSTED_STATEMENTS = Table(
    "posted_statements",
    "tenant_id bigint, nom string, client_key string, request_id bigint, statement_id bigint,"
    " fetched_at timestamp_ntz",
    key=("tenant_id", "nom"),
)


def filter_statement_words(words: DataFrame, statements: DataFrame) -> DataFrame:
    """Filter ``words`` to the materialized ``statements``, shuffling few unrelated rows."""
    statement_ids = statements.select(*STATEMENT_KEYS)
    condition, is_exact = scan_filter(statement_ids)
    words = words.where(condition)
    return (
        words
        if is_exact
        else semi_join(words, statement_ids, STATEMENT_KEYS, by=["page_no"])
    )


def _prefilter_words(
    words: DataFrame, statements: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Approximate ``filter_statement_words`` without a shuffle.

    Returns the words, plus the statement IDs to keep if false positives may remain. Those are
    dropped after parsing, which shuffles one row per block of pages instead of one per word.
    """
    statement_ids = statements.select(
        F.col("statement_id").cast(words.schema["statement_id"].dataType)
    )
    condition, is_exact = scan_filter(statement_ids)
    if is_exact:
        return words.where(condition), None
    return prefilter_rows(words.where(condition), statement_ids), (
        None if fits_broadcast(statement_ids) else statement_ids
    )


def read_statements(
    store: Store, statements: DataFrame, words: DataFrame | None = None
) -> ParsedStatements:
    """Parse the materialized ``statements`` from ``words``, which defaults to the store's words."""
    candidate_words, ids_to_keep = _prefilter_words(
        store.read(STATEMENT_WORDS) if words is None else words, statements
    )
    return ParsedStatements(candidate_words, only=ids_to_keep)


def _read_posting_progress(
    store: Store, accounts: DataFrame, scope: Column | None, revised: DataFrame | None
) -> DataFrame:
    """Return each account's posted download (``rows``) and closing balance row (``closing``).

    Both structs flag whether their statement is in ``revised``. If ``scope`` is given, only
    ``accounts`` are looked up.
    """
    account_keys = (
        None if scope is None else materialize(accounts.select(ACCOUNT_KEY).distinct())
    )

    def read_as_struct(
        alias: str, table: Table, statement_id_col: str, *columns: str
    ) -> DataFrame:
        snapshot = store.snapshot(table).of(store.pharmacies)
        rows = (
            snapshot.rows()
            if account_keys is None
            else snapshot.lookup(account_keys).where(scope)
        )
        rows = rows.withColumn("statement_id", F.col(statement_id_col))
        if revised is None:
            rows = rows.withColumn("revised", F.lit(False))
        else:
            revised_flags = revised.selectExpr(*STATEMENT_KEYS, "true AS revised")
            rows = skew_join(
                rows, revised_flags, STATEMENT_KEYS, "left", by=ACCOUNT_KEY
            ).fillna(False, "revised")
        return rows.select(*ACCOUNT_KEY, F.struct(*columns, "revised").alias(alias))

    posted = read_as_struct(
        "rows", POSTED_STATEMENTS, "statement_id", "client_key", *FETCH_ORDER_COLUMNS
    )
    balance_columns = ("solde", "stated", "delivered")
    closings = read_as_struct(
        "closing", CLOSING_BALANCES, "stated.statement_id", *balance_columns
    )
    return posted.join(closings, ACCOUNT_KEY, "full")


def _with_posting_progress(
    accounts: DataFrame, progress: DataFrame, keys: Sequence[str], reload: bool
) -> DataFrame:
    """Add each account's ``closing`` row and its ``posted`` and ``stated`` high-water marks.

    The marks identify the downloads that supplied the ledger rows and the closing balance, and are
    comparable with ``fetch_order_key``. If unknown they hold nulls, which sort before any download.
    """

    def high_water_mark(source: Column, revised_col: str) -> Column:
        # Once a name is reassigned to another customer key, ignore the old key's downloads.
        is_valid = (
            F.lit(not reload)
            & ~F.col(revised_col)
            & (source["client_key"] == F.col("client_key"))
        )
        return F.struct(
            *(
                F.when(is_valid, source[name]).alias(name)
                for name in FETCH_ORDER_COLUMNS
            )
        )

    return skew_join(
        accounts.select(*keys, "nom"), progress, ACCOUNT_KEY, "left", by=keys
    ).select(
        *keys,
        "nom",
        "closing",
        high_water_mark(F.col("rows"), "rows.revised").alias("posted"),
        high_water_mark(F.col("closing.stated"), "closing.revised").alias("stated"),
    )


class StatementPosting:
    """Posts ``downloads`` to the matching ``accounts``, joined on ``keys``.

    With ``reload``, earlier postings are ignored: the latest of these downloads replaces the
    account's data even if it, or a newer one, was already posted. When posting to a subset of
    accounts, pass ``scope``, a predicate that they all satisfy. It enables data skipping in scans,
    so little of the other accounts' progress is shuffled.

    ``revised`` lists statements for which more words have arrived. Everything derived from them is
    recomputed, and a closing balance that they no longer state is retracted. ``words`` is a
    callable that returns at least the words of the statements in a DataFrame; by default they are
    read from the data directory.

    Many names can share a key that has many downloads. To avoid a many-to-many join, both sides are
    reduced to one row per key first, so no account is paired with every download of its key.
    """

    def __init__(
        self,
        store: Store,
        accounts: DataFrame,
        downloads: DataFrame,
        keys: Sequence[str] = CUSTOMER_KEY,
        *,
        reload: bool = False,
        scope: Column | None = None,
        revised: DataFrame | None = None,
        words: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._store = store
        self._keys = keys
        self._words = words
        self._revises = revised is not None
        self._rereads = reload or revised is not None
        progress = _read_posting_progress(store, accounts, scope, revised)
        self._accounts = materialize(
            _with_posting_progress(accounts, progress, keys, reload)
        )
        self.outstanding = materialize(self._outstanding(downloads))

    def post(self, *extra_changes: Append) -> DataFrame:
        """Commit ledger rows and closing balances, together with ``extra_changes``.

        Returns the accounts whose rows were replaced, each with its statement.
        """
        newer_downloads = self._with_newest(self.outstanding).where(
            fetch_order_key() > F.col("posted")
        )
        candidates = newer_downloads.select(POSTED_STATEMENTS.columns)
        postings = materialize(self._per_account(candidates, FETCH_ORDER_COLUMNS))
        statements = read_statements(self._store, postings, self._words_for(postings))
        summary = materialize(statements.reconciliation)
        row_counts = commit_ledger(
            self._store,
            lambda: self._new_rows(statements.ledger, postings, summary),
            postings,
            lambda: self._changed(self._closings(self._stating(postings, summary))),
            Upsert(POSTED_STATEMENTS, postings),
            self._findings(REJECTED_LINES, statements.rejected, postings),
            self._findings(
                BALANCE_WARNINGS, summary.where("status = 'unbalanced'"), postings
            ),
            *extra_changes,
        )
        log_warnings(row_counts)
        return postings

    def post_closings(self) -> DataFrame:
        """Commit only closing balances; return the accounts that have one from a statement."""
        # Prefilter false positives are harmless: only outstanding statements can set a balance.
        words, _ = _prefilter_words(self._words_for(self.outstanding), self.outstanding)
        closings = materialize(self._closings(find_section_bounds(words)))
        self._store.commit(self._changed(closings))
        return closings.select(*ACCOUNT_KEY, "stated.statement_id")

    def _words_for(self, statements: DataFrame) -> DataFrame:
        return (
            self._words(statements)
            if self._words
            else self._store.read(STATEMENT_WORDS)
        )

    def _outstanding(self, downloads: DataFrame) -> DataFrame:
        """Return the usable downloads that may change an account's rows or closing balance."""
        usable = downloads.where(is_usable()).select(
            *CUSTOMER_KEY, "request_id", *FETCH_ORDER_COLUMNS
        )
        progress_by_key = self._accounts.groupBy(*self._keys).agg(
            F.min("posted").alias("oldest_rows"),
            F.max("posted").alias("newest_rows"),
            F.min("stated").alias("oldest_closing"),
        )
        order_key = fetch_order_key()
        is_already_posted = (order_key == F.col("oldest_rows")) & (
            order_key == F.col("newest_rows")
        )
        return (
            skew_join(usable.distinct(), progress_by_key, self._keys, by=STATEMENT_KEYS)
            .where(
                (order_key > F.least("oldest_rows", "oldest_closing"))
                & ~is_already_posted
            )
            .select(usable.columns)
        )

    def _with_newest(self, downloads: DataFrame, how: str = "inner") -> DataFrame:
        latest_downloads = last_per_key(downloads, self._keys, FETCH_ORDER_COLUMNS)
        return skew_join(self._accounts, latest_downloads, self._keys, how, by=["nom"])

    def _per_account(self, candidates: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Deduplicate by account, which has one customer key but may appear in many requests."""
        return (
            candidates
            if self._keys == CUSTOMER_KEY
            else last_per_key(candidates, ACCOUNT_KEY, order_by)
        )

    def _new_rows(
        self, ledger: DataFrame, postings: DataFrame, summary: DataFrame
    ) -> DataFrame:
        """Build the ledger rows for ``postings``, with consecutive IDs after all existing ones."""
        row_counts = summary.where("row_count > 0").select(*STATEMENT_KEYS, "row_count")
        accounts = skew_join(
            postings.select(*ACCOUNT_KEY, *STATEMENT_KEYS),
            row_counts,
            STATEMENT_KEYS,
            by=["nom"],
        )
        accounts = materialize(accounts)
        total_rows = accounts.agg(F.sum("row_count")).first()[0]
        last_id = claim_ids(self._store, LEDGER_ROWS, total_rows or 0)
        accounts = reserve_id_ranges(accounts, ACCOUNT_KEY, "row_count", after=last_id)
        rows = skew_join(ledger, accounts, STATEMENT_KEYS, by=["line_no"]).withColumns(
            {"row_id": F.col("id_before") + F.col("seq"), "reference": F.lit(None)}
        )
        return materialize(LEDGER_ROWS.conform(rows))

    def _findings(self, table: Table, rows: DataFrame, postings: DataFrame) -> Append:
        """Build the change for validation findings; reparsing a statement replaces its old ones."""
        return (
            Replace(table, rows, keys=postings)
            if self._rereads
            else Upsert(table, rows)
        )

    def _stating(self, postings: DataFrame, summary: DataFrame) -> DataFrame:
        """Return ``closing`` for ``postings`` and for other statements they do not supersede."""
        parsed_closings = summary.selectExpr(
            *STATEMENT_KEYS, "closing_printed AS closing"
        )
        latest_with_closing = (
            self.outstanding.join(
                parsed_closings.where("closing IS NOT NULL"),
                STATEMENT_KEYS,
                "left_semi",
            )
            .groupBy(*self._keys)
            .agg(F.max(fetch_order_key()).alias("settled"))
        )
        unparsed = self.outstanding.join(postings, STATEMENT_KEYS, "left_anti")
        fallbacks = skew_join(
            unparsed, latest_with_closing, self._keys, "left", by=STATEMENT_KEYS
        ).where(F.isnull("settled") | (fetch_order_key() > F.col("settled")))
        fallbacks = materialize(fallbacks.select(*STATEMENT_KEYS))
        bounds = find_section_bounds(
            filter_statement_words(self._words_for(fallbacks), fallbacks)
        )
        return parsed_closings.unionByName(bounds.select(parsed_closings.columns))

    def _closings(self, bounds: DataFrame) -> DataFrame:
        """Return closing rows for accounts with a closing balance in any statement, old or new."""
        stated_balances = bounds.where("closing IS NOT NULL").selectExpr(
            *STATEMENT_KEYS, "closing AS solde"
        )
        candidates = self._with_newest(
            materialize(self.outstanding.join(stated_balances, STATEMENT_KEYS)), "left"
        )
        is_newer = F.isnotnull("solde") & (fetch_order_key() > F.col("stated"))
        original_balance = F.expr(
            "if(closing.stated IS NULL, closing.solde, closing.stated.displaced)"
        )
        new_closing = F.struct(
            "client_key",
            *FETCH_ORDER_COLUMNS,
            "solde",
            original_balance.alias("displaced"),
        )
        latest_closing = F.when(is_newer, new_closing).when(
            F.isnotnull("stated.statement_id"), F.col("closing.stated")
        )
        closings = candidates.select(
            *ACCOUNT_KEY, "closing", latest_closing.alias("stated")
        )
        order_by = [f"stated.{name}" for name in FETCH_ORDER_COLUMNS]
        return self._per_account(closings.where("stated IS NOT NULL"), order_by)

    def _changed(self, closings: DataFrame) -> Append:
        is_unchanged = F.expr(
            "stated <=> closing.stated AND stated.solde <=> closing.solde"
        )
        rows = closings.where(~is_unchanged).select(
            *ACCOUNT_KEY, "stated.solde", "stated", "closing.delivered"
        )
        if not self._revises:
            return Upsert(CLOSING_BALANCES, rows)
        retracted = self._accounts.where("closing.revised").join(
            closings, ACCOUNT_KEY, "left_anti"
        )
        fallback_balance = "coalesce(closing.delivered.solde, closing.stated.displaced)"
        restored = retracted.selectExpr(
            *ACCOUNT_KEY, fallback_balance, "NULL", "closing.delivered"
        )
        rows = materialize(rows.union(restored))
        return Replace(CLOSING_BALANCES, rows.where("solde IS NOT NULL"), keys=rows)
