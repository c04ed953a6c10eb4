"""Detect payments that are offset by a same-day return or credit note.

When goods are returned, the portal also prints the refund as a payment. Counting both would reduce
the balance twice, so such a payment is *suppressed*: it keeps its amount but does not affect the
balance. A payment is suppressed under either rule:

* Same amount: a return or credit note on the same day has the payment's amount. One offset can
  match many payments, and a payment whose own label names a return or credit matches itself.
* Whole day: a single return equals the sum of all payments on that day.

Dates are compared as strings, so invalid dates are matched like any other. All functions expect
movements that have been through ``assign_blocks`` and have ``date_text``, ``total`` and the label
flags; ``keys`` identify the statement or account within which the rules apply.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ardoise.functions.money import MONEY_TYPE
from ardoise.operators.core.blocks import (
    SLOT_COLUMN,
    join_block_aggregates,
    row_number,
    scan,
    aggregate_blocks,
)
from ardoise.operators.core.joins import materialize_if_shuffled, skew_join
from ardoise.sources.scratch import materialize

_IS_OFFSET_EXPR = "(is_return OR is_credit)"


def _with_amount(movements: DataFrame) -> DataFrame:
    return movements.withColumn("amount", F.abs("total"))


def _amount_group_keys(keys: Sequence[str]) -> list[str]:
    return [*keys, "date_text", "amount"]


def _aggregate_by_day_and_amount(
    movements: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Count payments, returns and offsets (returns or credits) per day and amount."""
    is_payment = F.col("is_payment")
    is_offset = F.expr(_IS_OFFSET_EXPR)
    return aggregate_blocks(
        _with_amount(movements).where(is_payment | is_offset),
        _amount_group_keys(keys),
        F.count_if(is_payment).alias("payments"),
        F.count_if("is_return").alias("returns"),
        F.count_if(is_offset).alias("offsets"),
        F.count_if(is_payment & is_offset).alias("self_matches"),
        F.min(F.when(is_offset, F.col(order_col))).alias("first_offset"),
    )


def _with_day_cancelled(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Each window partition has one row per distinct amount of the day, not per movement, so its size
    # is bounded: a statement can print at most 100,000 distinct amounts.
    day_window = Window.partitionBy(*keys, "date_text")
    return groups.withColumn(
        "payment_sum", F.sum(F.col("payments") * F.col("amount")).over(day_window)
    ).withColumn(
        "day_cancelled",
        F.bool_or(F.expr("returns > 0 AND amount = payment_sum")).over(day_window),
    )


def _with_day_cancelled_via_join(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``day_cancelled`` for days with any number of distinct amounts. Null means false."""
    groups = materialize(groups)
    day_keys = [*keys, "date_text"]
    cancelled_days = (
        groups.groupBy(*day_keys)
        .agg(F.sum(F.col("payments") * F.col("amount")).alias("amount"))
        .join(groups.where("returns > 0"), _amount_group_keys(keys), "left_semi")
        .selectExpr(*day_keys, "true AS day_cancelled")
    )
    return skew_join(
        groups, materialize(cancelled_days), day_keys, "left", by=["amount"]
    )


def mark_suppressed(
    movements: DataFrame, keys: Sequence[str], order_col: str, *, printed: bool = False
) -> DataFrame:
    """Add the ``suppressed`` flag and ``effect``, the movement's contribution to the balance.

    Set ``printed`` for amounts read from statements. These are below 1,000, which allows a simpler
    query plan.
    """
    apply_day_rule = _with_day_cancelled if printed else _with_day_cancelled_via_join
    groups = apply_day_rule(
        _aggregate_by_day_and_amount(movements, keys, order_col), keys
    )
    cancelled = materialize(
        groups.where("payments > 0 AND (offsets > 0 OR day_cancelled)").select(
            *_amount_group_keys(keys), SLOT_COLUMN, F.lit(True).alias("cancelled")
        )
    )
    flagged = join_block_aggregates(
        _with_amount(movements), cancelled, _amount_group_keys(keys), "left"
    ).selectExpr(
        *movements.columns, "is_payment AND cancelled IS NOT NULL AS suppressed"
    )
    return materialize_if_shuffled(flagged, cancelled).withColumn(
        "effect", F.expr("if(suppressed, 0, total)")
    )


def match_payments_by_amount(
    movements: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return each payment with its count of matching returns and credits, and its first match."""
    payments = _with_amount(movements).where("is_payment")
    matched = _aggregate_by_day_and_amount(movements, keys, order_col).where(
        "payments > 0 AND offsets > 0"
    )
    return join_block_aggregates(
        payments, matched, _amount_group_keys(keys), "left"
    ).select(
        *keys,
        order_col,
        "date_text",
        "amount",
        F.coalesce("offsets", F.lit(0)).alias("match_count"),
        F.col("first_offset").alias("first_match_no"),
        F.isnotnull("offsets").alias("cancelled"),
    )


def aggregate_payments_by_day(
    movements: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return each day with payments, their sum, and whether a single return cancels them all."""
    return (
        _with_day_cancelled(
            _aggregate_by_day_and_amount(movements, keys, order_col), keys
        )
        .groupBy(*keys, "date_text")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.max("payment_sum").cast(MONEY_TYPE).alias("payment_sum"),
            F.sum("returns").alias("return_count"),
            F.bool_or("day_cancelled").alias("cancelled"),
        )
        .where("payment_count > 0")
    )


def find_unpaired_payments(
    movements: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the suppressed payments that one-to-one matching would leave unpaired.

    Each return or credit is paired with the earliest available payment. Movements labeled as both a
    payment and an offset are excluded from the pairing.
    """
    group_keys = _amount_group_keys(keys)
    surplus_groups = (
        _aggregate_by_day_and_amount(movements, keys, order_col)
        .withColumn("payment_count", F.expr("payments - self_matches"))
        .withColumn("offset_count", F.expr("offsets - self_matches"))
        .where("offset_count BETWEEN 1 AND payment_count - 1")
    )
    payments = _with_amount(movements).where(f"is_payment AND NOT {_IS_OFFSET_EXPR}")
    return (
        scan(
            materialize(join_block_aggregates(payments, surplus_groups, group_keys)),
            group_keys,
            [order_col],
            turn=row_number(),
        )
        .where("turn > offset_count")
        .select(
            *keys, order_col, "date_text", "amount", "payment_count", "offset_count"
        )
    )
