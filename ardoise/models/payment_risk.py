"""Predict the risk that a debtor makes no payment in the six months after a cutoff date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.functions.dates import day_literal, parse_iso_date
from ardoise.functions.labels import is_payment, reduces_balance
from ardoise.sources.tables import ACCOUNT_KEY

HORIZON_DAYS = 180

# Account features as of the cutoff date. All are log-transformed before entering the model.
FEATURES = (
    "idle_days",
    "days_since_payment",
    "age_days",
    "payments",
    "payments_in_horizon",
    "payments_in_year",
    "charges",
    "charges_in_horizon",
    "charges_in_year",
    "balance",
)


def build_debtor_features(ledger: DataFrame, *cutoffs: date) -> DataFrame:
    """Return the features and the ``unpaid`` target for each debtor at each ``cutoff``.

    Only ``unpaid`` uses rows dated after the cutoff.
    """
    days_ago = F.col("days_ago")
    is_paid = F.col("paid")
    is_charged = F.col("charged")
    is_historical = days_ago >= 0

    def in_lookback(days: int) -> Column:
        return days_ago.between(0, days - 1)

    account_age = F.max(days_ago)
    return (
        ledger.select(
            *ACCOUNT_KEY,
            "row_id",
            "solde",
            parse_iso_date("date_text").alias("day"),
            is_payment().alias("paid"),
            (~reduces_balance()).alias("charged"),
        )
        .withColumn("cutoff", F.explode(F.array(*map(day_literal, cutoffs))))
        .withColumn("days_ago", F.date_diff("cutoff", "day"))
        .groupBy(*ACCOUNT_KEY, "cutoff")
        .agg(
            F.max_by("solde", F.when(is_historical, F.col("row_id"))).alias("balance"),
            (F.count_if(is_paid & days_ago.between(-HORIZON_DAYS, -1)) == 0).alias(
                "unpaid"
            ),
            F.min(F.when(is_historical, days_ago)).alias("idle_days"),
            F.coalesce(
                F.min(F.when(is_historical & is_paid, days_ago)), account_age
            ).alias("days_since_payment"),
            account_age.alias("age_days"),
            F.count_if(is_paid & is_historical).alias("payments"),
            F.count_if(is_paid & in_lookback(HORIZON_DAYS)).alias(
                "payments_in_horizon"
            ),
            F.count_if(is_paid & in_lookback(365)).alias("payments_in_year"),
            F.count_if(is_charged & is_historical).alias("charges"),
            F.count_if(is_charged & in_lookback(HORIZON_DAYS)).alias(
                "charges_in_horizon"
            ),
            F.count_if(is_charged & in_lookback(365)).alias("charges_in_year"),
        )
        .where("balance > 0")
    )


def _with_feature_vector(debtors: DataFrame) -> DataFrame:
    return debtors.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FEATURES)))
    )


def train(debtors: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression, or return None unless both classes are present."""
    if debtors.select("unpaid").distinct().count() < 2:
        return None
    training_df = _with_feature_vector(debtors).withColumn(
        "label", F.col("unpaid").cast("double")
    )
    return LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)


def score(model: LogisticRegressionModel | None, debtors: DataFrame) -> DataFrame:
    """Predict each debtor's ``risk``, defaulting to 0.5 when there is no model."""
    if model is None:
        scored = debtors.withColumn("risk", F.lit(0.5))
    else:
        risk = vector_to_array(F.col("probability"))[1]
        scored = model.transform(_with_feature_vector(debtors)).withColumn("risk", risk)
    return scored.select(*ACCOUNT_KEY, "balance", "unpaid", "risk")


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for ``risk``: debtor counts, ROC AUC and Brier score."""
    labeled = scored.withColumn("label", F.col("unpaid").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled)
    has_both_classes = F.bool_or("unpaid") & ~F.bool_and("unpaid")
    return labeled.agg(
        F.count("*").alias("debtors"),
        F.count_if("unpaid").alias("unpaid_debtors"),
        F.when(has_both_classes, auc).alias("area_under_roc"),
        F.avg(F.expr("pow(risk - label, 2)")).alias("brier_score"),
    )
