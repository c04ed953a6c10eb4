"""Reconcile the download log with the statement words that actually landed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.functions.downloads import is_usable
from ardoise.operators.core.joins import semi_join, skew_join
from ardoise.operators.downloads import get_latest_statements
from ardoise.operators.lines import STATEMENT_KEYS
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY


def validate_landed_statements(
    downloads: DataFrame, block_stats: DataFrame
) -> DataFrame:
    """Return the statements that fail validation, each with its first failed check.

    ``downloads`` has one row per logged statement. ``block_stats`` has the ``word_count``,
    ``page_count`` and ``last_page`` of each statement's blocks, which must not share any pages.
    """
    landed = block_stats.groupBy(*STATEMENT_KEYS).agg(
        F.sum("word_count").alias("word_count"),
        (F.greatest(F.max("last_page"), F.lit(0)) - F.sum("page_count")).alias(
            "missing_pages"
        ),
    )
    logged = downloads.select(
        *STATEMENT_KEYS, *CUSTOMER_KEY, is_usable().alias("usable")
    )
    usable = F.col("usable")
    has_words = F.col("word_count") > 0
    finding = (
        F.when(usable.isNull(), "unlogged")
        .when(has_words & ~usable, "not_usable")
        .when(usable & ~has_words, "no_words")
        .when(F.col("missing_pages") > 0, "lost_pages")
    )
    return (
        logged.join(landed, STATEMENT_KEYS, "full")
        .fillna(0, ["word_count", "missing_pages"])
        .select(
            *STATEMENT_KEYS,
            *CUSTOMER_KEY,
            finding.alias("finding"),
            "word_count",
            "missing_pages"
        )
        .where("finding IS NOT NULL")
    )


def with_affected_accounts(
    findings: DataFrame, directory: DataFrame, downloads: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Join each finding to the accounts that its statement would overwrite.

    A finding with no such account appears once, with a null name. ``rows_at_stake`` is the
    account's current ledger row count.
    """
    latest_statements = get_latest_statements(directory, downloads).select(
        *STATEMENT_KEYS, "nom"
    )
    matched = materialize(
        skew_join(latest_statements, findings, STATEMENT_KEYS, by=["nom"])
    )
    rows_by_account = semi_join(ledger, matched, ACCOUNT_KEY, by=["row_id"]).groupBy(
        *ACCOUNT_KEY
    )
    unmatched = findings.join(
        matched.select(STATEMENT_KEYS).distinct(), STATEMENT_KEYS, "left_anti"
    )
    return (
        matched.join(
            rows_by_account.agg(F.count("*").alias("rows_at_stake")),
            ACCOUNT_KEY,
            "left",
        )
        .unionByName(unmatched, allowMissingColumns=True)
        .fillna(0, ["rows_at_stake"])
    )
