"""Pharmacy-facing account views: totals, movements and the CSV export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.functions.labels import class_total_aggregates
from ardoise.functions.money import MONEY_SUM_TYPE
from ardoise.functions.records import to_csv_record
from ardoise.operators.core.blocks import (
    BLOCK_COLUMN,
    assign_blocks_by_sampling,
    row_number,
    scan,
)
from ardoise.sources.tables import ACCOUNT_KEY

# Mapping of CSV header to ledger column, and the suffix of the export's file name.
EXPORT_COLUMNS = {
    "nom": "nom",
    "date": "date_text",
    "reference": "reference",
    "libelle": "libelle",
    "total": "total",
    "solde": "solde",
}
EXPORT_SUFFIX = "_ventes.csv"


def last_balance_agg() -> Column:
    """Return an aggregate expression for the balance after an account's last row."""
    return F.max_by("solde", "row_id")


def get_last_balances(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each account's ``row_count``, current ``balance`` and any ``extra_aggs``."""
    return ledger.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("row_count"),
        last_balance_agg().alias("balance"),
        *extra_aggs,
    )


def select_closing_balances(
    closings: DataFrame, alias: str = "closing_printed"
) -> DataFrame:
    """Select the account key and the stored closing balance as ``alias``, for joining to accounts."""
    return closings.select(*ACCOUNT_KEY, F.col("solde").alias(alias))


def compute_account_summary(ledger: DataFrame) -> DataFrame:
    """Compute each account's opening balance, four class totals and closing balance."""
    opening_balance = F.min_by("solde", "row_id") - F.min_by("total", "row_id")
    return ledger.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("row_count"),
        opening_balance.cast(MONEY_SUM_TYPE).alias("opening_recomputed"),
        *class_total_aggregates(),
        last_balance_agg().alias("closing_computed"),
    )


def split_ledger_into_blocks(ledger: DataFrame) -> DataFrame:
    """Split large accounts into blocks of consecutive rows."""
    return assign_blocks_by_sampling(ledger, ACCOUNT_KEY, ["row_id"])


def with_sequence_number(ledger: DataFrame) -> DataFrame:
    """Add ``seq``, the 1-based row number within each account."""
    return scan(
        split_ledger_into_blocks(ledger), ACCOUNT_KEY, ["row_id"], seq=row_number()
    ).drop(BLOCK_COLUMN)


def get_sequenced_ledger(ledger: DataFrame) -> DataFrame:
    """Return the stored movements with ``seq`` instead of row ids; posted rows already have it."""
    posted = ledger.where("seq IS NOT NULL")
    unsequenced = ledger.where("seq IS NULL")
    return posted.unionByName(with_sequence_number(unsequenced)).select(
        *ACCOUNT_KEY,
        "seq",
        "statement_id",
        "date_text",
        "reference",
        "libelle",
        "total",
        "solde",
    )


def display_columns() -> list[Column | str]:
    """Return the movement columns as displayed on the account page."""
    amounts = (
        F.col(name).cast("string").alias(f"{name}_text") for name in ("total", "solde")
    )
    return ["date_text", "reference", "libelle", *amounts]


def build_export_records(ledger: DataFrame) -> DataFrame:
    """Build each account's CSV records: the header as line 0, then its rows in order."""
    # Emit the header from each account's first row to avoid a second pass over the ledger.
    line_numbers = F.explode(F.expr("if(seq = 1, array(0, seq), array(seq))"))
    header = F.lit(",".join(EXPORT_COLUMNS))
    record = F.when(F.col("line_no") == 0, header).otherwise(
        to_csv_record(*EXPORT_COLUMNS.values())
    )
    return (
        with_sequence_number(ledger)
        .withColumn("line_no", line_numbers)
        .select(
            *ACCOUNT_KEY,
            "line_no",
            F.concat("nom", F.lit(EXPORT_SUFFIX)).alias("file_name"),
            record.alias("csv_line"),
        )
    )
