"""Jobs that train a model, save it to the store with a report, and return its predictions."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.functions.dates import day_literal
from ardoise.models import label_direction, payment_risk, segments
from ardoise.operators.core.joins import skew_join
from ardoise.operators.statements import ParsedStatements
from ardoise.period import CLOSED_ON
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Overwrite, Store, Upsert
from ardoise.sources.tables import LEDGER_ROWS, STATEMENT_WORDS, Table

Model = LogisticRegressionModel | None

# Path to the current version of each model; null if the training data was insufficient.
SAVED_MODELS = Table(
    "saved_models", "model_name string, folder string", key=("model_name",)
)

PAYMENT_RISK_QUALITY = Table(
    "payment_risk_quality",
    "debtors bigint, unpaid_debtors bigint, area_under_roc double, brier_score double",
)

DISPUTED_WORDINGS = Table(
    "disputed_wordings",
    "wording string, row_count bigint, rules_lower boolean, predicted boolean",
)

SEGMENT_CENTRES = Table(
    "segment_centres",
    "segment_no int, account_count bigint, recency_days double, sale_count double, spend double",
)


def _save_model(store: Store, name: str, fitted_model: Model) -> tuple[Model, Upsert]:
    """Save a model and return the reloaded copy with the upsert that registers it as current.

    Predicting with the reloaded copy verifies the saved model. It also drops the training summary,
    which references the session and cannot be serialized to executors.
    """
    model_dir = None
    if fitted_model is not None:
        model_dir = f"{store.root}/models/{name}/{store.new_edition()}"
        fitted_model.save(model_dir)
    registry_entry = store.spark.sql(
        "SELECT ? AS model_name, ? AS folder", [name, model_dir]
    )
    return model_dir and LogisticRegressionModel.load(model_dir), Upsert(
        SAVED_MODELS, registry_entry
    )


def payment_risk_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    train_on: date = date(2023, 12, 31),
    as_of: date = date(2024, 6, 30),
) -> DataFrame:
    """Train a non-payment classifier on the debtors at ``train_on``; score those at ``as_of``."""
    if train_on + timedelta(days=payment_risk.HORIZON_DAYS) > as_of:
        raise ValueError(f"the outcomes of {train_on} are not yet known on {as_of}")
    store = Store(spark, data_dir, store_dir)
    debtors = materialize(
        payment_risk.build_debtor_features(store.read(LEDGER_ROWS), train_on, as_of)
    )
    fitted_model = payment_risk.train(
        debtors.where(F.col("cutoff") == day_literal(train_on))
    )
    model, registry_upsert = _save_model(store, "payment_risk", fitted_model)
    scored = payment_risk.score(
        model, debtors.where(F.col("cutoff") == day_literal(as_of))
    )
    store.commit(
        registry_upsert, Overwrite(PAYMENT_RISK_QUALITY, payment_risk.quality(scored))
    )
    return scored


def label_direction_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    train_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on older movements to predict which labels lower a balance, and score later movements.

    Wordings where the model disagrees with the keyword rules are written to ``disputed_wordings``.
    """
    store = Store(spark, data_dir, store_dir)
    movements = ParsedStatements(store.read(STATEMENT_WORDS)).movements
    examples = materialize(label_direction.examples(movements))
    is_training = F.col("entry_date") < day_literal(train_before)
    model, registry_upsert = _save_model(
        store, "label_direction", label_direction.train(examples.where(is_training))
    )
    predictions = materialize(label_direction.predict(model, examples))
    store.commit(
        registry_upsert,
        Overwrite(DISPUTED_WORDINGS, predictions.where("predicted <> rules_lower")),
    )
    line_key = ["statement_id", "line_no"]
    return skew_join(
        examples.where(~is_training), predictions, ["wording"], by=line_key
    ).select(*line_key, "libelle", "lowers", "predicted")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: date = CLOSED_ON,
    segment_count: int = 5,
) -> DataFrame:
    """Cluster accounts by recency, frequency and monetary value (RFM), and save the centroids."""
    store = Store(spark, data_dir, store_dir)
    rfm_features = materialize(
        segments.compute_rfm_features(store.read(LEDGER_ROWS), as_of)
    )
    segmented = segments.assign_segments(rfm_features, segment_count)
    store.commit(Overwrite(SEGMENT_CENTRES, segments.compute_centroids(segmented)))
    return segmented
