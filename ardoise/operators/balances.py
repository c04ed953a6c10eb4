"""Balances over time, computed from the stored ledger.

Rows are stored in insertion order rather than date order, and a suppressed payment keeps its
amount. These reports therefore use the change each row made to the balance:

* a row's *effect* is its balance minus the previous row's balance, or its total for the first row;
* an account's *base* is its balance before the first row;
* a row is *dated* if its date is valid. Undated rows belong to no period, so sums exclude them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ardoise.functions.dates import day_literal, parse_iso_date, is_in_period
from ardoise.functions.money import (
    MONEY_SUM_TYPE,
    money_sum,
    negative_part,
    positive_part,
)
from ardoise.operators.accounts import split_ledger_into_blocks
from ardoise.operators.core.blocks import previous_non_null, scan
from ardoise.period import Period
from ardoise.sources.tables import ACCOUNT_KEY

# Ledger columns required to compute effects.
EFFECT_INPUT_COLUMNS = (*ACCOUNT_KEY, "row_id", "date_text", "total", "solde")


def with_effects(ledger: DataFrame) -> DataFrame:
    """Add ``entry_date``, ``effect``, and ``base``, which is 0 after an account's first row."""
    lagged = scan(
        split_ledger_into_blocks(ledger),
        ACCOUNT_KEY,
        ["row_id"],
        solde_before=previous_non_null("solde"),
    )
    return lagged.withColumns(
        {
            "entry_date": parse_iso_date("date_text"),
            "effect": F.expr("coalesce(solde - solde_before, total)"),
            "base": F.expr("if(solde_before IS NULL, solde - total, 0)"),
        }
    ).drop("solde_before")


def compute_period_balances(ledger: DataFrame, period: Period) -> DataFrame:
    """Compute each account's opening balance, debits, credits and closing balance for the period."""
    entry_date = F.col("entry_date")
    start = day_literal(period.start)
    in_period = is_in_period(entry_date, period)
    return (
        with_effects(ledger)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            (money_sum("base") + money_sum("effect", entry_date < start))
            .cast(MONEY_SUM_TYPE)
            .alias("opening"),
            money_sum(positive_part("effect"), in_period).alias("debits"),
            money_sum(negative_part("effect"), in_period).alias("credits"),
            F.count_if(in_period).alias("row_count"),
            F.count_if(entry_date.isNull()).alias("undated_rows"),
        )
        .select(
            *ACCOUNT_KEY,
            "opening",
            "debits",
            "credits",
            F.expr("opening + debits + credits").cast(MONEY_SUM_TYPE).alias("closing"),
            "row_count",
            "undated_rows",
        )
    )


def _compute_balances_by(effects: DataFrame, date_col: str) -> DataFrame:
    """Compute the net change and running balance per account and ``date_col`` value."""
    # Aggregation leaves one row per day or month, which bounds the size of each window partition.
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    cumulative_change = F.sum("net_change").over(account_window.orderBy(date_col))
    return (
        effects.groupBy(*ACCOUNT_KEY, date_col)
        .agg(
            money_sum("base").alias("base"),
            money_sum("effect", F.isnotnull(date_col)).alias("net_change"),
            F.count("*").alias("row_count"),
        )
        .withColumn(
            "balance",
            (F.sum("base").over(account_window) + cumulative_change).cast(
                MONEY_SUM_TYPE
            ),
        )
        .where(F.isnotnull(date_col))
        .drop("base")
    )


def compute_monthly_balances(ledger: DataFrame, period: Period) -> DataFrame:
    """Compute each account's month-end balances in the period, from its first movement onward."""
    first_month, last_month = (
        F.last_day(day_literal(day)) for day in (period.start, period.end)
    )
    entry_month = F.last_day("entry_date")
    # Bucket all earlier movements into the month before the period, which is not reported.
    month = F.when(
        entry_month <= last_month,
        F.greatest(entry_month, F.last_day(F.add_months(first_month, -1))),
    )
    active_months = _compute_balances_by(
        with_effects(ledger).withColumn("month", month), "month"
    )

    next_month = F.lead("month").over(Window.partitionBy(*ACCOUNT_KEY).orderBy("month"))
    months_to_next = F.months_between(
        F.coalesce(next_month, F.last_day(F.date_add(last_month, 1))), "month"
    )
    return (
        active_months.withColumn("lasts", months_to_next.cast("int"))
        .withColumn("quiet_months", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .selectExpr(
            *ACCOUNT_KEY,
            "last_day(add_months(month, quiet_months)) AS month_end",
            "balance",
            "if(quiet_months = 0, net_change, 0) AS net_change",
            "if(quiet_months = 0, row_count, 0) AS row_count",
        )
        .where(F.col("month_end") >= first_month)
    )


def compute_daily_receivables(ledger: DataFrame) -> DataFrame:
    """Compute total receivables and prepayments per pharmacy for each day with movements.

    Each account contributes deltas only on the days it has movements. Taking a running sum of
    these deltas avoids generating a row for every account on every day.
    """
    balance = F.col("balance")
    prev_balance = F.col("before")
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("entry_date")
    daily_deltas = (
        _compute_balances_by(with_effects(ledger), "entry_date")
        .withColumn("before", F.lag("balance", default=0).over(account_window))
        .groupBy("tenant_id", "entry_date")
        .agg(
            money_sum(positive_part(balance) - positive_part(prev_balance)).alias(
                "receivable"
            ),
            money_sum(negative_part(balance) - negative_part(prev_balance)).alias(
                "prepaid"
            ),
            (F.count_if(balance > 0) - F.count_if(prev_balance > 0)).alias(
                "debtor_count"
            ),
        )
    )
    tenant_window = Window.partitionBy("tenant_id").orderBy("entry_date")
    return daily_deltas.select(
        "tenant_id",
        "entry_date",
        F.sum("receivable")
        .over(tenant_window)
        .cast(MONEY_SUM_TYPE)
        .alias("receivable"),
        F.sum("prepaid").over(tenant_window).cast(MONEY_SUM_TYPE).alias("prepaid"),
        F.sum("debtor_count").over(tenant_window).alias("debtor_count"),
    )
