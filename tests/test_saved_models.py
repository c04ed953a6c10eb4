"""Tests that trained models are persisted in the store. All data is synthetic."""

from pyspark.ml.classification import LogisticRegressionModel

from ardoise.plans import models
from ardoise.sources.tables import LEDGER_ROWS
from tests.support import write_input_file, money, collect_sorted_rows


def load_saved_model(shop, model_name):
    model_dir = dict(shop.rows(models.SAVED_MODELS, "model_name", "folder"))[model_name]
    assert f"{shop.store}/models/{model_name}/" in model_dir
    return LogisticRegressionModel.load(model_dir)


def test_label_direction_model_is_saved(shop):
    line_suffixes = ["-01-01 - Vente 5,00 15,00", "-01-02 - Virement 5,00 10,00"]
    shop.download(
        1,
        "1",
        1,
        *(
            f"{year}{suffix}"
            for year in [2023] * 9 + [2024]
            for suffix in line_suffixes
        ),
    )
    predictions = collect_sorted_rows(
        models.label_direction_model(*shop.places), "libelle", "predicted"
    )
    assert predictions == [("Vente", False), ("Virement", True)]
    assert load_saved_model(shop, "label_direction").numClasses == 2


def test_payment_risk_model_is_saved(shop):
    payment = {
        "date_text": "2024-02-01",
        "libelle": "Paiement",
        "total": money(-1),
        "solde": money(0),
    }
    write_input_file(
        shop.data, LEDGER_ROWS, [payment | {"row_id": 9, "tenant_id": 1, "nom": "Ana"}]
    )
    assert collect_sorted_rows(models.payment_risk_model(*shop.places), "nom") == [
        ("Bo",),
        ("Cy",),
    ]
    assert load_saved_model(shop, "payment_risk").numClasses == 2
