"""Aggregate statistics over the stored ledger, across accounts and pharmacies."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.functions import labels
from ardoise.functions.dates import parse_iso_date
from ardoise.functions.money import MONEY_TYPE, money_sum
from ardoise.operators.core.joins import skew_join
from ardoise.operators.core.medians import lower_median
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import ACCOUNT_KEY

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000
# Doubles preserve cent precision up to this amount.
_MAX_EXACT_DOUBLE_AMOUNT = 10**12
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _month_text() -> Column:
    """Return the row's month as YYYY-MM, or null if its date is invalid."""
    return F.when(
        parse_iso_date("date_text").isNotNull(), F.left("date_text", F.lit(7))
    )


def roll_up_totals(ledger: DataFrame) -> DataFrame:
    """Roll up the four class totals by pharmacy and month, pharmacy and year, pharmacy, and overall."""
    # Pre-aggregate by month so that each row is processed once rather than once per rollup level.
    monthly_totals = ledger.groupBy("tenant_id", _month_text().alias("month")).agg(
        F.count("*").alias("row_count"), *labels.class_total_aggregates()
    )
    grain = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .when(F.grouping("tenant_id") == 0, "tenant")
        .otherwise("all")
    )
    return (
        monthly_totals.withColumn("year", F.left("month", F.lit(4)))
        .rollup("tenant_id", "year", "month")
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            *(money_sum(name).alias(name) for name in labels.CLASS_TOTAL_COLUMNS),
        )
        .where("year IS NOT NULL OR grain IN ('tenant', 'all')")
        .select(
            "grain",
            "tenant_id",
            F.coalesce("month", "year", F.lit("all")).alias("period_text"),
            "row_count",
            *labels.CLASS_TOTAL_COLUMNS,
        )
    )


def estimate_active_accounts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct active accounts per month, per year and overall from monthly HLL sketches."""
    monthly_sketches = (
        ledger.groupBy(_month_text().alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*ACCOUNT_KEY), _SKETCH_BITS).alias("accounts"),
        )
        .where("month IS NOT NULL")
    )
    aggregates = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
    ]
    periods = F.explode(F.array("month", F.left("month", F.lit(4))))
    by_period = (
        monthly_sketches.withColumn("period_text", periods)
        .groupBy("period_text")
        .agg(*aggregates)
    )
    return by_period.unionByName(
        monthly_sketches.agg(F.lit("all").alias("period_text"), *aggregates)
    )


def estimate_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate quantiles of absolute amounts per pharmacy and movement kind with mergeable sketches.

    The sketch stores doubles, so an estimate too large for cent precision is joined back to the
    source amounts to recover an exact decimal value.
    """
    group_keys = ["tenant_id", "kind"]
    amounts = ledger.select(
        "tenant_id",
        "total",
        labels.kind().alias("kind"),
        F.abs("total").cast("double").alias("rounded"),
    )
    quantiles = F.percentile_approx(
        "rounded", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = (
        amounts.groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select(
            *group_keys, "row_count", F.posexplode("quantiles").alias("at", "rounded")
        )
    )
    large_amounts = (
        amounts.where(
            ~F.col("total").between(-_MAX_EXACT_DOUBLE_AMOUNT, _MAX_EXACT_DOUBLE_AMOUNT)
        )
        .groupBy(*group_keys, "rounded")
        .agg(F.min(F.abs("total")).alias("exact"))
    )
    amount = F.coalesce("exact", F.col("rounded").try_cast(MONEY_TYPE))
    quantile_columns = (
        F.max(F.when(F.col("at") == i, amount)).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    with_exact_amounts = estimates.join(large_amounts, [*group_keys, "rounded"], "left")
    return with_exact_amounts.groupBy(*group_keys, "row_count").agg(*quantile_columns)


def fit_trends(ledger: DataFrame, as_of: date, months: int) -> DataFrame:
    """Fit a least-squares line to each pharmacy's monthly sales and forecast the next month.

    Months are indexed from 0 and end with the month of ``as_of``. A month without sales contributes
    zero to both sums below, so missing months need no gap filling.
    """
    if months < 2:
        raise ValueError("a trend takes at least two months")
    entry_date = parse_iso_date("date_text")
    month_index = (
        (F.year(entry_date) - as_of.year) * 12
        + F.month(entry_date)
        - as_of.month
        + months
        - 1
    )
    is_sale_in_range = labels.in_sales_total() & F.col("x").between(0, months - 1)
    # Doubling the offset from the mean month index makes it an integer, which keeps the sum exact.
    doubled_x_offset = 2 * F.col("x") - (months - 1)
    x_mean = (months - 1) / 2
    x_sum_squares = months * (months**2 - 1) / 12
    slope = money_sum(doubled_x_offset * F.col("total"), is_sale_in_range).cast(
        "double"
    ) / (2 * x_sum_squares)
    y_mean = money_sum("total", is_sale_in_range).cast("double") / months
    return (
        ledger.withColumn("x", month_index)
        .groupBy("tenant_id")
        .agg(
            money_sum("total", is_sale_in_range).alias("sales_sum"),
            slope.alias("slope"),
            (y_mean - slope * x_mean).alias("intercept"),
            (y_mean + slope * (months - x_mean)).alias("forecast"),
        )
    )


def find_outlier_sales(
    ledger: DataFrame, min_sales: int, mad_threshold: int
) -> DataFrame:
    """Return the sales more than ``mad_threshold`` MADs above their account's median sale.

    MAD is the median absolute deviation. Accounts with fewer than ``min_sales`` sales or a MAD of 0
    are excluded.
    """
    sales = ledger.where(labels.is_sale()).withColumn("amount", F.abs("total"))
    amount_counts = materialize(sales.groupBy(*ACCOUNT_KEY, "amount").count())
    eligible_accounts = (
        amount_counts.groupBy(*ACCOUNT_KEY)
        .agg(F.sum("count").alias("n"))
        .where(F.col("n") >= min_sales)
    )
    medians = materialize(
        lower_median(amount_counts, ACCOUNT_KEY, "amount", "count")
        .join(eligible_accounts, ACCOUNT_KEY, "left_semi")
        .withColumnRenamed("amount", "usual_amount")
    )
    abs_deviation = F.abs(F.col("amount") - F.col("usual_amount")).cast(MONEY_TYPE)
    deviation_counts = materialize(
        skew_join(amount_counts, medians, ACCOUNT_KEY, by=["amount"])
        .groupBy(*ACCOUNT_KEY, "usual_amount", abs_deviation.alias("spread"))
        .agg(F.sum("count").alias("count"))
    )
    mad_stats = lower_median(
        deviation_counts, [*ACCOUNT_KEY, "usual_amount"], "spread", "count"
    )
    return (
        skew_join(
            sales,
            materialize(mad_stats.where("spread > 0")),
            ACCOUNT_KEY,
            by=["row_id"],
        )
        .where(
            F.col("amount") - F.col("usual_amount") > mad_threshold * F.col("spread")
        )
        .select("row_id", *ACCOUNT_KEY, "amount", "usual_amount", "spread")
    )
