"""Merge statements with overlapping periods into a full history for each customer.

Each day is assigned to the latest statement that covers it. Periods are never exploded into
individual days. Instead, as in a segment tree, each period is decomposed into a few calendar
buckets of 1, 8, 64, ... days. Each bucket keeps its latest statement, and a day is resolved by
looking up the one bucket that contains it at each level.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ardoise.functions.downloads import fetch_order_key
from ardoise.functions.money import MONEY_TYPE
from ardoise.operators.core.blocks import (
    assign_blocks_by_sampling,
    row_number,
    running_sum,
    scan,
)
from ardoise.operators.core.joins import skew_join
from ardoise.operators.downloads import with_coverage_intervals
from ardoise.operators.lines import STATEMENT_KEYS
from ardoise.operators.statements import ParsedStatements
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import CUSTOMER_KEY

_INTERVAL_KEYS = [*CUSTOMER_KEY, "covered_from"]

_FAN_OUT = 8
# Bucket size in days at each level. Eight top-level buckets cover the entire supported date range.
_LEVEL_SPANS = [_FAN_OUT**level for level in range(8)]


def merge_statement_history(
    periods: DataFrame, statements: ParsedStatements
) -> tuple[DataFrame, DataFrame]:
    """Return the merged history and the movements rejected for an invalid or out-of-period date.

    ``periods`` has one row per download. Consecutive covered days form a coverage interval, whose
    running balance starts from the opening balance of the statement assigned to its first day.
    """
    opening_balances = statements.bounds.where("header_no IS NOT NULL").select(
        *STATEMENT_KEYS, "opening"
    )
    periods = materialize(
        _with_interval_start(
            materialize(periods.join(opening_balances, STATEMENT_KEYS))
        )
    )
    movements = statements.effects.select(
        *STATEMENT_KEYS,
        "line_no",
        "date_text",
        "entry_date",
        "libelle",
        "total",
        "suppressed",
        "effect",
    )
    rejection_reason = F.when(F.isnull("entry_date"), "impossible_date").when(
        F.expr("entry_date NOT BETWEEN start_date AND end_date"), "outside_period"
    )
    classified = materialize(
        skew_join(movements, periods, STATEMENT_KEYS, by=["line_no"]).select(
            *movements.columns,
            *_INTERVAL_KEYS,
            "base",
            "contested",
            rejection_reason.alias("reason"),
        )
    )

    # The only statement in an interval owns all its days, so only contested intervals need a lookup.
    valid = classified.where("reason IS NULL")
    contested = valid.where("contested")
    days = contested.select(*CUSTOMER_KEY, "entry_date").distinct()
    day_owners = materialize(_day_owners(days, periods.where("contested")))
    resolved = materialize(
        skew_join(
            contested, day_owners, day_owners.columns, "left_semi", by=["line_no"]
        )
    )
    merged = valid.where("NOT contested").unionByName(resolved)
    order_cols = ["entry_date", "line_no"]
    blocks = assign_blocks_by_sampling(merged, _INTERVAL_KEYS, order_cols)
    running_totals = scan(
        blocks,
        _INTERVAL_KEYS,
        order_cols,
        seq=row_number(),
        moved=running_sum("effect"),
    )
    history = running_totals.withColumn(
        "solde", F.expr("base + moved").cast(MONEY_TYPE)
    )
    return history, classified.where("reason IS NOT NULL")


def _with_interval_start(periods: DataFrame) -> DataFrame:
    """Add the start date of each period's coverage interval and the ``base`` balance on that date.

    A period is ``contested`` if its interval contains other periods.
    """
    periods_by_start = periods.groupBy(*CUSTOMER_KEY, "start_date").agg(
        F.max("end_date").alias("end_date"),
        F.max_by("opening", fetch_order_key()).alias("opening"),
        F.count("*").alias("period_count"),
    )
    interval_window = Window.partitionBy(*CUSTOMER_KEY, "stretch").orderBy("start_date")
    full_window = interval_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = with_coverage_intervals(periods_by_start).select(
        *CUSTOMER_KEY,
        "start_date",
        F.first("start_date").over(interval_window).alias("covered_from"),
        F.first("opening").over(interval_window).alias("base"),
        (F.sum("period_count").over(full_window) > 1).alias("contested"),
    )
    return skew_join(
        periods, interval_starts, [*CUSTOMER_KEY, "start_date"], by=STATEMENT_KEYS
    )


def _day_owners(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the ``statement_id`` of the latest statement covering each customer's ``entry_date``."""
    span = F.col("span")
    first_bucket = F.ceil(F.greatest(_day_number("start_date"), F.lit(0)) / span)
    end_exclusive = F.least(_day_number("end_date"), F.lit(date.max.toordinal())) + 1
    last_bucket = F.floor(end_exclusive / span) - 1
    # Only buckets near the period's boundaries are needed; higher levels cover the interior.
    boundary_buckets = F.array_union(
        F.sequence(first_bucket, F.least(first_bucket + _FAN_OUT - 2, last_bucket)),
        F.sequence(F.greatest(last_bucket - _FAN_OUT + 2, first_bucket), last_bucket),
    )
    latest_per_bucket = (
        periods.withColumn("span", F.explode(F.lit(_LEVEL_SPANS)))
        .withColumn(
            "place", F.explode(F.when(first_bucket <= last_bucket, boundary_buckets))
        )
        .groupBy(*CUSTOMER_KEY, "span", "place")
        .agg(F.max(fetch_order_key()).alias("newest"))
    )
    return (
        days.withColumn("span", F.explode(F.lit(_LEVEL_SPANS)))
        .withColumn("place", F.floor(_day_number("entry_date") / span))
        .join(latest_per_bucket, [*CUSTOMER_KEY, "span", "place"])
        .groupBy(*CUSTOMER_KEY, "entry_date")
        .agg(F.max("newest").alias("newest"))
        .select("newest.statement_id", "entry_date")
    )


def _day_number(column: str) -> Column:
    return F.unix_date(column).cast("long") + date(1970, 1, 1).toordinal()
