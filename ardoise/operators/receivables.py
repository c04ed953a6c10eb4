"""Accounts receivable and debt aging. See ``balances`` for base, effect and dated rows.

A positive effect is a *charge* and a negative one is a *relief*; the base is treated as an undated
effect that precedes all others. Reliefs are applied to the oldest charges first (FIFO).
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.functions import labels
from ardoise.functions.dates import day_literal, parse_iso_date
from ardoise.functions.money import (
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    money_sum,
    negative_part,
    is_negligible,
    positive_part,
)
from ardoise.operators.accounts import get_last_balances
from ardoise.operators.balances import with_effects
from ardoise.operators.core.blocks import (
    BLOCK_COLUMN,
    assign_blocks_by_sampling,
    key_sum,
    forward_fill,
    materialize_for_scan,
    row_number,
    running_sum,
    scan,
)
from ardoise.operators.core.joins import skew_join
from ardoise.operators.core.ranking import top_n_per_key
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY

UNKNOWN_INSURER = "UNKNOWN"


def _prepare_effects(ledger: DataFrame) -> DataFrame:
    effects = with_effects(ledger).select(
        *ACCOUNT_KEY, BLOCK_COLUMN, "row_id", "entry_date", "effect", "base"
    )
    return materialize_for_scan(effects)


def _charge_amount() -> Column:
    return positive_part("base") + positive_part("effect")


def _relief_amount() -> Column:
    return -(negative_part("base") + negative_part("effect"))


def compute_debt_aging(ledger: DataFrame, as_of: date) -> DataFrame:
    """Split each debtor's balance into aging buckets by the age of its unpaid charges on ``as_of``."""
    running_totals = scan(
        _prepare_effects(ledger),
        ACCOUNT_KEY,
        ["row_id"],
        charged=running_sum(_charge_amount()),
        all_relief=key_sum(_relief_amount()),
    )
    uncovered = F.col("uncovered")
    unpaid = F.col("unpaid")
    age = F.col("age")
    unpaid_base = F.least(uncovered, _charge_amount()) - unpaid
    return (
        running_totals.where("charged > all_relief")
        .withColumn("uncovered", F.expr("charged - all_relief"))
        .withColumns(
            {
                "unpaid": F.least(uncovered, positive_part("effect")),
                "age": F.date_diff(day_literal(as_of), "entry_date"),
            }
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max(uncovered).cast(MONEY_TYPE).alias("balance"),
            money_sum(unpaid, age <= 30).alias("due_0_30"),
            money_sum(unpaid, age.between(31, 60)).alias("due_31_60"),
            money_sum(unpaid, age.between(61, 90)).alias("due_61_90"),
            money_sum(unpaid, age > 90).alias("due_over_90"),
            money_sum(unpaid_base + F.when(age.isNull(), unpaid).otherwise(0)).alias(
                "due_undated"
            ),
        )
    )


def allocate_reliefs(ledger: DataFrame) -> DataFrame:
    """Allocate reliefs to charges, returning the amount settled and days to settle for each pair.

    Each charge is an interval of the account's cumulative charges, and each relief an interval of
    its cumulative reliefs. The amount allocated to a pair is the overlap of their intervals. Every
    overlap begins at the start of one of the two, so a single sweep over the sorted interval starts
    finds all overlaps without a range join.
    """
    running_totals = scan(
        _prepare_effects(ledger),
        ACCOUNT_KEY,
        ["row_id"],
        number=row_number(),
        charged=running_sum(_charge_amount()),
        relieved=running_sum(_relief_amount()),
    )
    base_and_row_expr = """inline(array(
        struct(0 AS number, NULL AS day, base AS effect, abs(base) AS ends),
        struct(number, entry_date AS day, effect, if(effect > 0, charged, relieved) AS ends)
    ))"""
    intervals = materialize(
        running_totals.selectExpr(*ACCOUNT_KEY, base_and_row_expr)
        .where("effect <> 0")
        .selectExpr(
            *ACCOUNT_KEY,
            "ends - abs(effect) AS begins",
            "effect > 0 AS is_charge",
            "struct(number, day, ends) AS stretch",
        )
    )
    return (
        scan(
            assign_blocks_by_sampling(intervals, ACCOUNT_KEY, ["begins"]),
            ACCOUNT_KEY,
            ["begins", "is_charge"],
            charge=forward_fill(F.expr("if(is_charge, stretch, NULL)")),
            relief=forward_fill(F.expr("if(is_charge, NULL, stretch)")),
        )
        .where("charge.ends > begins AND relief.ends > begins")
        .select(
            *ACCOUNT_KEY,
            F.col("charge.number").alias("charge_no"),
            F.col("relief.number").alias("relief_no"),
            F.expr("least(charge.ends, relief.ends) - begins")
            .cast(MONEY_SUM_TYPE)
            .alias("amount"),
            F.date_diff("relief.day", "charge.day").alias("days_to_settle"),
        )
    )


def settle_sales(ledger: DataFrame) -> DataFrame:
    """Return the sold, relieved (paid, returned or credited) and open amounts per document number."""
    is_sale = labels.is_sale()
    is_relief = labels.reduces_balance()
    entry_date = F.col("entry_date")
    sold_amount = money_sum("total", is_sale)
    relieved_amount = money_sum(-F.col("effect"), is_relief)
    open_amount = F.col("open_amount")
    status = (
        F.when(is_negligible(open_amount), "settled")
        .when(open_amount > 0, "open")
        .otherwise("overpaid")
    )
    return (
        with_effects(ledger)
        .groupBy(*ACCOUNT_KEY, labels.extract_document_number().alias("document_no"))
        .agg(
            F.bool_or(is_sale).alias("has_sale"),
            sold_amount.alias("sold"),
            relieved_amount.alias("relieved"),
            (sold_amount - relieved_amount).cast(MONEY_SUM_TYPE).alias("open_amount"),
            F.min(F.when(is_sale, entry_date)).alias("sale_date"),
            F.max(F.when(is_relief, entry_date)).alias("last_relief_date"),
        )
        .where("has_sale AND document_no IS NOT NULL")
        .withColumn("status", status)
        .drop("has_sale")
    )


def get_top_debtors(ledger: DataFrame, top_n: int) -> DataFrame:
    """Return each pharmacy's ``top_n`` debtors with their share of its debt and last payment date."""
    last_payment_date = F.max(F.when(labels.is_payment(), parse_iso_date("date_text")))
    debtors = get_last_balances(
        ledger, last_payment_date.alias("last_payment_date")
    ).where("balance > 0")
    debt_by_tenant = debtors.groupBy("tenant_id").agg(
        F.sum("balance").cast("double").alias("owed")
    )
    return (
        top_n_per_key(debtors, ["tenant_id"], [F.desc("balance"), "nom"], top_n)
        .join(debt_by_tenant, "tenant_id")
        .selectExpr(
            "tenant_id",
            "rank_no",
            "nom",
            "balance",
            "CAST(balance AS double) / owed AS debt_share",
            "last_payment_date",
        )
    )


def compute_exposure_by_insurer(
    ledger: DataFrame, directory: DataFrame, cards: DataFrame
) -> DataFrame:
    """Aggregate each pharmacy's balances by the insurer on the customer's contact card."""
    insurers = cards.select(*CUSTOMER_KEY, "organisme")
    account_insurers = skew_join(directory, insurers, CUSTOMER_KEY, by=["nom"])
    return (
        get_last_balances(ledger)
        .join(account_insurers, ACCOUNT_KEY, "left")
        .groupBy(
            "tenant_id",
            F.coalesce("organisme", F.lit(UNKNOWN_INSURER)).alias("insurer"),
        )
        .agg(
            F.count("*").alias("account_count"),
            F.count_if(F.col("balance") > 0).alias("debtor_count"),
            money_sum(positive_part("balance")).alias("receivable"),
            money_sum(negative_part("balance")).alias("prepaid"),
        )
    )
