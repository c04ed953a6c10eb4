"""Reporting jobs for customer accounts and balance history, based on the stored ledger."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ardoise.functions.dates import is_iso_date_in_period
from ardoise.operators import accounts, balances, receivables, sales
from ardoise.operators.directory import get_latest_contacts
from ardoise.operators.requests import (
    get_single_customer_requests,
    get_requested_movements,
)
from ardoise.period import CLOSED_ON, Period
from ardoise.sources.store import Store
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    CUSTOMER_KEYS,
    DIRECTORY_LISTING,
    LEDGER_ROWS,
    REFRESH_REQUESTS,
)

log = logging.getLogger(__name__)


def _read_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return Store(spark, data_dir, store_dir).read(LEDGER_ROWS)


def _read_effect_inputs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    tenant_id: int | None = None,
) -> DataFrame:
    """Read the ledger columns needed to compute balance effects, ready for repeated scans."""
    store = Store(spark, data_dir, store_dir)
    return store.read_once(
        LEDGER_ROWS, tenant_id, columns=balances.EFFECT_INPUT_COLUMNS
    )


def account_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
    nom: str | None = None,
) -> DataFrame:
    """Return each account's opening balance, totals, last balance and printed closing balance."""
    store = Store(spark, data_dir, store_dir)
    if not store.exists(LEDGER_ROWS):
        log.warning(
            "there is no table %s yet; run statement_refresh first", LEDGER_ROWS.name
        )
    summary = accounts.compute_account_summary(store.read(LEDGER_ROWS, tenant_id, nom))
    closing_balances = accounts.select_closing_balances(
        store.read(CLOSING_BALANCES, tenant_id, nom)
    )
    return summary.join(closing_balances, ACCOUNT_KEY, "left")


def account_movements(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
    nom: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """List movements for display, optionally filtered by account and date range."""
    date_filter = (
        is_iso_date_in_period("date_text", Period.checked(start, end))
        if start or end
        else "true"
    )
    ledger = Store(spark, data_dir, store_dir).read_once(
        LEDGER_ROWS, tenant_id, nom, where=date_filter
    )
    return accounts.with_sequence_number(ledger).select(
        *ACCOUNT_KEY, "seq", *accounts.display_columns()
    )


def customer_ledger(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Return the customer's movements in the requested period for each single-customer request."""
    store = Store(spark, data_dir, store_dir)
    requests = store.read(REFRESH_REQUESTS, tenant_id)
    ledger_snapshot = (
        store.snapshot(LEDGER_ROWS)
        .of(tenant_id)
        .near(get_single_customer_requests(requests))
    )
    return get_requested_movements(requests, ledger_snapshot.rows())


def period_statement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Summarize each account over a period, by default from ``FIRST_DAY`` through yesterday."""
    period = Period.checked(start, end)
    return balances.compute_period_balances(
        _read_effect_inputs(spark, data_dir, store_dir, tenant_id), period
    )


def half_year_statement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int = CLOSED_ON.year,
) -> DataFrame:
    """Summarize each account from January through June of ``year``, for interim reporting."""
    start, end = date(year, 1, 1), date(year, 6, 30)
    return period_statement(spark, data_dir, store_dir, start=start, end=end)


def month_end_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: date = CLOSED_ON,
) -> DataFrame:
    """Compute each account's month-end balances, including months with no activity."""
    period = Period.checked(end=as_of)
    return balances.compute_monthly_balances(
        _read_effect_inputs(spark, data_dir, store_dir), period
    )


def daily_receivables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each pharmacy's daily receivables, debtor count and prepayments."""
    return balances.compute_daily_receivables(
        _read_effect_inputs(spark, data_dir, store_dir)
    )


def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: date = CLOSED_ON,
) -> DataFrame:
    """Break down each outstanding balance by the age of its unpaid charges."""
    return receivables.compute_debt_aging(
        _read_effect_inputs(spark, data_dir, store_dir), as_of
    )


def payment_allocation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Allocate payments to charges in FIFO order and compute the time to settlement."""
    return receivables.allocate_reliefs(_read_effect_inputs(spark, data_dir, store_dir))


def sale_settlement(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each sale to the payments, returns and credits that reference its number."""
    store = Store(spark, data_dir, store_dir)
    columns = (*balances.EFFECT_INPUT_COLUMNS, "libelle")
    return receivables.settle_sales(store.read_once(LEDGER_ROWS, columns=columns))


def top_debtors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Return the customers with the largest outstanding balances for each pharmacy."""
    return receivables.get_top_debtors(_read_ledger(spark, data_dir, store_dir), top)


def insurer_exposure(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate each pharmacy's receivables and prepayments by customer insurer."""
    store = Store(spark, data_dir, store_dir)
    contacts = get_latest_contacts(store.read(DIRECTORY_LISTING))
    return receivables.compute_exposure_by_insurer(
        store.read(LEDGER_ROWS), store.read(CUSTOMER_KEYS), contacts
    )


def movement_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Roll up sales, payments, credits and returns by month, year and pharmacy, and overall."""
    return sales.roll_up_totals(_read_ledger(spark, data_dir, store_dir))


def sales_trend(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: date = CLOSED_ON,
    months: int = 24,
) -> DataFrame:
    """Fit a linear trend to each pharmacy's monthly sales and forecast the next month."""
    return sales.fit_trends(_read_ledger(spark, data_dir, store_dir), as_of, months)


def approx_active_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active accounts per month, per year and overall."""
    return sales.estimate_active_accounts(_read_ledger(spark, data_dir, store_dir))


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper percentiles of amounts, by pharmacy and movement kind."""
    return sales.estimate_quantiles(_read_ledger(spark, data_dir, store_dir))
