"""Classify whether a label reduces the balance, using printed statement balances as ground truth.

The keyword rules miss labels such as "Virement reçu" and misclassify "Rejet de paiement". When the
printed balance changes by exactly a row's amount, the sign of the change gives a training target
without manual annotation.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.functions.labels import reduces_balance, normalize_label
from ardoise.operators.statement_audits import with_previous_printed_balance
from ardoise.sources.scratch import materialize

_NUM_HASH_FEATURES = 2**14

# Unigrams and bigrams of the normalized label, plus the keyword rules' prediction, which the model
# falls back on for out-of-vocabulary words.
_TERMS_EXPR = """concat(
    words,
    transform(words, (word, at) -> concat_ws(' ', coalesce(get(words, at - 1), '^'), word)),
    array(if(rules_lower, 'rules: lower', 'rules: raise'))
)"""


def examples(movements: DataFrame) -> DataFrame:
    """Build training examples from dated movements whose printed balance determines ``lowers``."""
    balance_delta = F.expr("printed_balance - printed_before")
    return (
        with_previous_printed_balance(movements)
        .where(
            F.isnotnull("entry_date")
            & (balance_delta != 0)
            & (F.abs(balance_delta) == F.abs("raw_total"))
        )
        .select(
            "statement_id",
            "line_no",
            "entry_date",
            "libelle",
            normalize_label().alias("wording"),
            (balance_delta < 0).alias("lowers"),
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all("wording", F.lit(r"[\p{L}\p{M}]+"), 0)
    tokenized = df.withColumns(
        {"words": words, "rules_lower": reduces_balance("wording")}
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.setBinary(True).transform(
        tokenized.withColumn("terms", F.expr(_TERMS_EXPR))
    )


def train(training_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression, or return None unless both classes are present.

    Examples are first aggregated by ``wording``, so the fit iterates over distinct wordings rather
    than movements. Weights are the square root of the count, so rare wordings still contribute.
    """
    wording_counts = materialize(training_df.groupBy("wording", "lowers").count())
    if wording_counts.select("lowers").distinct().count() < 2:
        return None
    weighted = wording_counts.withColumns(
        {"label": F.col("lowers").cast("double"), "weight": F.sqrt("count")}
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-5, standardization=False, tol=1e-3
    )
    return regression.fit(_with_features(weighted))


def predict(model: LogisticRegressionModel | None, df: DataFrame) -> DataFrame:
    """Return the ``predicted`` and rule-based directions for each distinct ``wording``."""
    wordings = _with_features(
        df.groupBy("wording").agg(F.count("*").alias("row_count"))
    )
    if model is None:
        predictions = wordings.withColumn("predicted", F.col("rules_lower"))
    else:
        predictions = model.transform(wordings).withColumn(
            "predicted", F.col("prediction") == 1
        )
    return predictions.select("wording", "row_count", "rules_lower", "predicted")
