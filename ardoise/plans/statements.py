"""Jobs that process every downloaded statement, not just the latest for each customer."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ardoise.functions import labels
from ardoise.operators import offsets
from ardoise.operators.lines import STATEMENT_KEYS, assemble_lines
from ardoise.operators.statement_audits import find_balance_breaks, explain_mismatches
from ardoise.operators.statements import ParsedStatements, find_section_bounds
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Overwrite, Store
from ardoise.sources.tables import STATEMENT_WORDS, Table

log = logging.getLogger(__name__)

REJECTED_LINES = Table(
    "rejected_lines",
    "statement_id bigint, line_no bigint, line_text string, reason string",
    key=("statement_id",),
    row_id=("line_no",),
)

BALANCE_WARNINGS = Table(
    "balance_warnings",
    "statement_id bigint, closing_computed decimal(18,2), closing_printed decimal(18,2),"
    " difference decimal(18,2)",
    key=("statement_id",),
)


def log_warnings(rows_written: dict[str, int]) -> None:
    """Log a warning if a commit wrote rows to the balance warnings table."""
    if count := rows_written[BALANCE_WARNINGS.name]:
        log.warning(
            "%d statements do not add up; see the table %s",
            count,
            BALANCE_WARNINGS.name,
        )


def _words(spark: SparkSession, data_dir: str, store_dir: str | None) -> DataFrame:
    return Store(spark, data_dir, store_dir).read(STATEMENT_WORDS)


def words_to_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assemble the positioned words of each statement into numbered lines of text."""
    return assemble_lines(_words(spark, data_dir, store_dir))


def statement_bounds(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Locate each statement's movement section and extract its opening and closing balances."""
    return find_section_bounds(_words(spark, data_dir, store_dir))


def parse_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse each movement line into date, label, amount and printed balance."""
    return ParsedStatements(_words(spark, data_dir, store_dir)).movements.select(
        "statement_id",
        "line_no",
        "date_text",
        "entry_date",
        "libelle",
        "raw_total",
        "printed_balance",
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write dated lines that fail parsing to a quarantine table, with the rejection reason."""
    store = Store(spark, data_dir, store_dir)
    return store.save(
        REJECTED_LINES, ParsedStatements(store.read(STATEMENT_WORDS)).rejected
    )


def classify_movements(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each movement by its label and sign its amount accordingly."""
    return ParsedStatements(_words(spark, data_dir, store_dir)).movements.select(
        "statement_id",
        "line_no",
        "libelle",
        *labels.FLAG_COLUMNS,
        labels.kind().alias("kind"),
        "total",
    )


def offset_exact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check each payment for a return or credit note with the same date and amount."""
    movements = ParsedStatements(_words(spark, data_dir, store_dir)).movements
    return offsets.match_payments_by_amount(movements, STATEMENT_KEYS, "line_no")


def offset_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check each day's payments for a single return that equals their sum."""
    movements = ParsedStatements(_words(spark, data_dir, store_dir)).movements
    return offsets.aggregate_payments_by_day(movements, STATEMENT_KEYS, "line_no")


def offset_overreach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List payments suppressed by a return or credit note that was already matched."""
    movements = ParsedStatements(_words(spark, data_dir, store_dir)).movements
    return offsets.find_unpaired_payments(movements, STATEMENT_KEYS, "line_no")


def running_balance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each statement's ledger with a running balance.

    Amounts are signed by their label. A payment offset by a same-day return or credit note is
    marked ``suppressed``: it keeps its amount but does not affect the balance.
    """
    return ParsedStatements(_words(spark, data_dir, store_dir)).ledger.drop("seq")


def statement_reconcile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each statement against its closing balance and record mismatches as warnings."""
    store = Store(spark, data_dir, store_dir)
    reconciliation = ParsedStatements(store.read(STATEMENT_WORDS)).reconciliation
    result = materialize(reconciliation.drop("header_no", "rejected_count"))
    log_warnings(
        store.commit(Overwrite(BALANCE_WARNINGS, result.where("status = 'unbalanced'")))
    )
    return result


def statement_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    head_lines: int = 5,
) -> DataFrame:
    """Return the extraction log for each statement, with its first lines as a sample."""
    return ParsedStatements(
        _words(spark, data_dir, store_dir), head_lines
    ).extraction_log


def printed_balance_breaks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find movements that are inconsistent with their printed balances and classify each break."""
    return find_balance_breaks(ParsedStatements(_words(spark, data_dir, store_dir)))


def mismatch_causes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Identify the most likely cause for each statement that fails reconciliation."""
    return explain_mismatches(ParsedStatements(_words(spark, data_dir, store_dir)))
