"""Diagnose mismatches between a recomputed ledger and the balances printed on its statement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.functions.money import MONEY_TYPE, is_negligible
from ardoise.operators.core.blocks import previous_non_null, scan
from ardoise.operators.lines import STATEMENT_KEYS
from ardoise.operators.statements import ParsedStatements


def with_previous_printed_balance(movements: DataFrame) -> DataFrame:
    """Add ``printed_before``, the balance printed on the statement's previous movement."""
    return scan(
        movements,
        STATEMENT_KEYS,
        ["line_no"],
        printed_before=previous_non_null("printed_balance"),
    )


def find_balance_breaks(statements: ParsedStatements) -> DataFrame:
    """Return the movements whose printed balance change differs from their computed ``effect``."""
    balance_delta = F.col("printed_step")
    total = F.col("total")
    # Detects a lost thousands group: 1 250,00 can be misparsed as 250,00 with a label ending in "1".
    excess = F.abs(balance_delta) - F.abs(total)
    cause = (
        F.when(balance_delta == total, "wrongly_suppressed")
        .when(balance_delta == 0, "not_applied")
        .when(balance_delta == -total, "wrong_sign")
        .when((excess > 0) & (excess % 1000 == 0), "lost_thousands")
        .otherwise("other")
    )
    printed_step = F.col("printed_balance") - F.coalesce("printed_before", "opening")
    return (
        with_previous_printed_balance(statements.effects)
        .withColumn("printed_step", printed_step.cast(MONEY_TYPE))
        .where("printed_step <> effect")
        .select(
            "statement_id",
            "line_no",
            "total",
            "effect",
            "printed_step",
            cause.alias("cause"),
        )
    )


def explain_mismatches(statements: ParsedStatements) -> DataFrame:
    """Return the most likely cause for each statement that fails closing balance reconciliation."""
    break_stats = (
        find_balance_breaks(statements)
        .groupBy(*STATEMENT_KEYS)
        .agg(
            F.count("*").alias("break_count"),
            F.min("line_no").alias("first_break_no"),
            F.min_by("cause", "line_no").alias("first_cause"),
        )
    )
    cause = (
        F.when(
            is_negligible(F.expr("closing_computed + closing_printed")),
            "closing_sign_lost",
        )
        .when(F.isnull("header_no"), "no_section")
        .when(F.col("rejected_count") > 0, "rejected_lines")
        .otherwise(F.coalesce("first_cause", F.lit("unexplained")))
    )
    return (
        statements.reconciliation.where("status = 'unbalanced'")
        .join(break_stats, STATEMENT_KEYS, "left")
        .fillna(0, ["break_count"])
        .select(
            "statement_id",
            "difference",
            "rejected_count",
            "break_count",
            "first_break_no",
            cause.alias("cause"),
        )
    )
