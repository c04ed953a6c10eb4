"""Data quality checks and repairs for the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.functions import labels
from ardoise.functions.money import MONEY_SUM_TYPE, money_sum, is_negligible
from ardoise.operators.accounts import (
    split_ledger_into_blocks,
    get_last_balances,
    select_closing_balances,
)
from ardoise.operators.core.blocks import BLOCK_COLUMN, key_first, running_sum, scan
from ardoise.operators.core.joins import skew_join
from ardoise.operators.lines import STATEMENT_KEYS
from ardoise.operators.offsets import mark_suppressed
from ardoise.operators.statements import ParsedStatements
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import ACCOUNT_KEY

# Natural key of a movement within an account.
MOVEMENT_KEYS = ["date_text", "libelle", "total"]


def reconcile_closings(ledger: DataFrame, closings: DataFrame) -> DataFrame:
    """Compare each account's last balance with its stored closing balance."""
    computed = F.col("closing_computed")
    printed = F.col("closing_printed")
    status = (
        F.when(computed.isNull(), "no_ledger")
        .when(printed.isNull(), "no_closing")
        .when(is_negligible(computed - printed), "balanced")
        .when(is_negligible(computed + printed), "sign_lost")
        .otherwise("unbalanced")
    )
    return (
        get_last_balances(ledger)
        .selectExpr(*ACCOUNT_KEY, "balance AS closing_computed")
        .join(select_closing_balances(closings), ACCOUNT_KEY, "full")
        .withColumns(
            {"difference": (computed - printed).cast(MONEY_SUM_TYPE), "status": status}
        )
    )


def summarize_account_data(
    ledger: DataFrame, closings: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each account's row counts, balances and last ledger row ID from the three tables."""
    product_counts = products.where("nom IS NOT NULL").groupBy(*ACCOUNT_KEY).count()
    table_summaries = (
        get_last_balances(ledger, F.max("row_id").alias("last_row_id"))
        .unionByName(product_counts, allowMissingColumns=True)
        .unionByName(select_closing_balances(closings), allowMissingColumns=True)
    )
    return table_summaries.groupBy(*ACCOUNT_KEY).agg(
        F.coalesce(F.max("row_count"), F.lit(0)).alias("ledger_count"),
        F.coalesce(F.max("count"), F.lit(0)).alias("product_count"),
        F.max("balance").alias("last_solde"),
        F.max("closing_printed").alias("closing"),
        F.max("last_row_id").alias("last_row_id"),
    )


def find_orphan_accounts(
    directory: DataFrame, ledger: DataFrame, closings: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the accounts that have data but whose name is missing from the directory."""
    account_summaries = summarize_account_data(ledger, closings, products).drop(
        "last_row_id"
    )
    return account_summaries.join(directory, ACCOUNT_KEY, "left_anti")


def recompute_balances(ledger: DataFrame) -> DataFrame:
    """Recompute ``total`` and ``solde`` using the same sign and offset rules as statements.

    The balance of an account's first row is preserved, as it is the only reference point available.
    Adds ``suppressed``, and ``changed`` to flag rows that differ from their stored values.
    """
    sign_corrected = split_ledger_into_blocks(ledger).withColumns(
        {
            **labels.keyword_flags(),
            "total": labels.apply_label_sign("total"),
            "stored_total": F.col("total"),
        }
    )
    running_totals = scan(
        mark_suppressed(sign_corrected, ACCOUNT_KEY, "row_id"),
        ACCOUNT_KEY,
        ["row_id"],
        base=key_first(F.expr("solde - effect")),
        moved=running_sum("effect"),
    )
    balance = F.expr("base + moved").cast(MONEY_SUM_TYPE)
    is_changed = F.expr("total <> stored_total") | (balance != F.col("solde"))
    return running_totals.withColumns({"solde": balance, "changed": is_changed}).drop(
        BLOCK_COLUMN, "stored_total", "effect", "base", "moved"
    )


def find_duplicate_movements(ledger: DataFrame) -> DataFrame:
    """Return the movements duplicated within an account, with the overcounted amount."""
    return (
        ledger.groupBy(*ACCOUNT_KEY, *MOVEMENT_KEYS)
        .agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .where("copies > 1")
        .select(
            "first_row_id",
            *ACCOUNT_KEY,
            *MOVEMENT_KEYS,
            "copies",
            "last_row_id",
            F.expr("total * (copies - 1)").cast(MONEY_SUM_TYPE).alias("excess"),
        )
    )


def build_label_catalog(ledger: DataFrame) -> DataFrame:
    """Return usage statistics per normalized label, and how many account totals it counts toward."""
    class_count = sum(
        condition.cast("int")
        for condition in labels.class_conditions("wording").values()
    )
    return (
        ledger.groupBy(labels.normalize_label().alias("wording"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("tenant_id").alias("tenant_count"),
            money_sum("total").alias("total_sum"),
        )
        .withColumn("class_count", class_count)
    )


def compare_with_statements(
    ledger: DataFrame, account_statements: DataFrame, statements: ParsedStatements
) -> DataFrame:
    """Diff each account's rows against the replacement statement given in ``account_statements``."""
    old_counts = (
        skew_join(
            ledger.drop(*STATEMENT_KEYS), account_statements, ACCOUNT_KEY, by=["row_id"]
        )
        .groupBy(*ACCOUNT_KEY, *STATEMENT_KEYS, *MOVEMENT_KEYS)
        .agg(F.count("*").alias("old_copies"))
    )
    new_counts = statements.movements.groupBy(*STATEMENT_KEYS, *MOVEMENT_KEYS).agg(
        F.count("*").alias("new_copies")
    )
    unchanged_counts = (
        old_counts.join(new_counts, [*STATEMENT_KEYS, *MOVEMENT_KEYS])
        .groupBy(*ACCOUNT_KEY)
        .agg(F.sum(F.least("old_copies", "new_copies")).alias("unchanged_rows"))
    )
    new_totals = statements.reconciliation.where("row_count > 0").selectExpr(
        *STATEMENT_KEYS, "row_count AS new_rows", "closing_computed AS new_solde"
    )
    return (
        skew_join(
            account_statements,
            materialize(new_totals),
            STATEMENT_KEYS,
            "left",
            by=["nom"],
        )
        .join(get_last_balances(ledger), ACCOUNT_KEY, "left")
        .join(unchanged_counts, ACCOUNT_KEY, "left")
        .fillna(0, ["row_count", "new_rows", "unchanged_rows"])
        .selectExpr(
            *ACCOUNT_KEY,
            *STATEMENT_KEYS,
            "unchanged_rows",
            "new_rows - unchanged_rows AS added_rows",
            "row_count - unchanged_rows AS removed_rows",
            "balance AS old_solde",
            "new_solde",
        )
    )
