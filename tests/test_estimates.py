"""Test models and sketches against exact results and for accuracy on held-out data."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from ardoise.definitions import build_definition_sql
from ardoise.plans import accounts, models
from ardoise.sources.store import Store
from ardoise.sources.tables import LEDGER_ROWS, STATEMENT_WORDS
from tests.support import (
    HEADER,
    assert_same_table,
    write_input_file,
    money,
    collect_sorted_rows,
    run_sql,
    make_word_rows,
)

MOVEMENTS_SQL = f"({build_definition_sql('ledger_movements')})"

DEBTORS_SQL = f"""
    SELECT tenant_id, nom,
           arg_max(solde, row_id) FILTER (entry_date <= DATE '2024-06-30') AS balance,
           count(*) FILTER (is_payment AND entry_date - DATE '2024-06-30' BETWEEN 1 AND 180) = 0
               AS unpaid
    FROM {MOVEMENTS_SQL} GROUP BY tenant_id, nom HAVING balance > 0"""

RFM_SQL = f"""
    SELECT tenant_id, nom, (DATE '2024-12-31' - max(entry_date))::INTEGER AS recency_days,
           count(*) AS sale_count, sum(abs(total))::DECIMAL(28, 2) AS spend
    FROM {MOVEMENTS_SQL} WHERE is_sale AND entry_date <= DATE '2024-12-31' GROUP BY tenant_id, nom"""

LATER_EXAMPLES_SQL = f"""
    SELECT statement_id, line_no, libelle, printed_balance < lag(printed_balance) OVER w AS lowers
    FROM ({build_definition_sql("parse_lines")})
    WINDOW w AS (PARTITION BY statement_id ORDER BY line_no)
    QUALIFY entry_date >= DATE '2024-01-01' AND raw_total <> 0
        AND abs(printed_balance - lag(printed_balance) OVER w) = abs(raw_total)"""


@pytest.fixture(scope="module")
def large_dir(data_root):
    return data_root / "sf0.1"


def test_payment_risk_ranks_holdout_debtors_without_data_leakage(
    spark, large_dir, tmp_path
):
    scored = models.payment_risk_model(
        spark, str(large_dir), str(tmp_path / "store")
    ).toArrow()
    assert_same_table(scored.drop_columns("risk"), run_sql(large_dir, DEBTORS_SQL))
    risk = scored["risk"].to_numpy()
    unpaid = scored["unpaid"].to_numpy()
    auc = (np.sign(risk[unpaid][:, None] - risk[~unpaid]).mean() + 1) / 2
    assert auc >= 0.70 and 0 <= risk.min() <= risk.max() <= 1

    store = Store(spark, large_dir, tmp_path / "store")
    reported_metrics = store.read(models.PAYMENT_RISK_QUALITY).first()
    assert reported_metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert LogisticRegressionModel.load(store.read(models.SAVED_MODELS).first().folder)

    ledger = pq.read_table(large_dir / "ledger_rows.parquet")
    write_input_file(
        tmp_path, LEDGER_ROWS, ledger.filter(pc.field("date_text") < "2024-07")
    )
    scored_without_future = models.payment_risk_model(spark, str(tmp_path)).toArrow()
    assert_same_table(
        scored_without_future.drop_columns("unpaid"), scored.drop_columns("unpaid")
    )


def test_payment_risk_rejects_training_on_unknown_outcomes(spark, hostile_dir):
    with pytest.raises(ValueError, match="not yet known"):
        models.payment_risk_model(spark, str(hostile_dir), train_on=date(2024, 3, 1))


def test_label_direction_is_accurate_even_where_keyword_rules_fail(
    spark, large_dir, tmp_path
):
    result = models.label_direction_model(
        spark, str(large_dir), str(tmp_path)
    ).toArrow()
    assert_same_table(
        result.drop_columns("predicted"), run_sql(large_dir, LATER_EXAMPLES_SQL)
    )
    result_pd = result.to_pandas()
    is_correct = result_pd.predicted == result_pd.lowers
    is_rule_mismatch = (
        result_pd.libelle.str.contains("paiement|retour|avoir", case=False)
        != result_pd.lowers
    )
    assert is_correct.mean() >= 0.97 and is_correct[is_rule_mismatch].mean() >= 0.70
    assert (
        result_pd.groupby(result_pd.libelle.str.lower()).predicted.nunique().max() == 1
    )
    disputed_df = Store(spark, large_dir, tmp_path).read(models.DISPUTED_WORDINGS)
    assert ("virement reçu #", True) in collect_sorted_rows(
        disputed_df, "wording", "predicted"
    )


def test_segments_explain_most_of_the_variance(spark, large_dir, tmp_path):
    result = models.customer_segments(spark, str(large_dir), str(tmp_path)).toArrow()
    assert_same_table(result.drop_columns("segment_no"), run_sql(large_dir, RFM_SQL))
    result_pd = result.to_pandas()
    log_features = np.log1p(
        result_pd[["recency_days", "sale_count", "spend"]].astype(float)
    )
    standardized = (log_features - log_features.mean()) / log_features.std()
    residuals = standardized - standardized.groupby(result_pd.segment_no).transform(
        "mean"
    )
    assert (residuals**2).sum().sum() <= 0.40 * (standardized**2).sum().sum()
    centroids_df = Store(spark, large_dir, tmp_path).read(models.SEGMENT_CENTRES)
    segment_sizes = result_pd.segment_no.value_counts()
    assert collect_sorted_rows(centroids_df, "segment_no", "account_count") == [
        (i, segment_sizes[i]) for i in range(5)
    ]


@pytest.mark.parametrize(
    ("job", "facts"),
    [
        (models.payment_risk_model, DEBTORS_SQL),
        (models.label_direction_model, LATER_EXAMPLES_SQL),
        (models.customer_segments, RFM_SQL),
    ],
    ids=["risk", "direction", "segments"],
)
def test_model_features_and_labels_match_sql_on_edge_cases(
    strained, hostile_dir, job, facts
):
    result = job(strained, str(hostile_dir)).toArrow()
    assert result.columns[-1].null_count == 0
    assert_same_table(
        result.remove_column(result.num_columns - 1), run_sql(hostile_dir, facts)
    )


@pytest.mark.parametrize("row_count", [0, 1, 2])
def test_models_return_defaults_with_insufficient_training_data(
    spark, tmp_path, row_count
):
    base_row = {
        "tenant_id": 1,
        "date_text": "2023-05-01",
        "libelle": "Vente",
        "total": money(5),
    }
    ledger = [
        base_row | {"row_id": i, "nom": str(i), "solde": money(5)}
        for i in range(row_count)
    ]
    lines = [HEADER] + [f"2024-05-01 - Vente 1,00 {i},00" for i in range(row_count + 1)]
    write_input_file(tmp_path, LEDGER_ROWS, ledger)
    write_input_file(tmp_path, STATEMENT_WORDS, make_word_rows(1, lines))
    job_args = (spark, str(tmp_path))
    assert (
        collect_sorted_rows(models.payment_risk_model(*job_args), "risk")
        == [(0.5,)] * row_count
    )
    assert (
        collect_sorted_rows(models.label_direction_model(*job_args), "predicted")
        == [(False,)] * row_count
    )
    assert (
        collect_sorted_rows(models.customer_segments(*job_args), "segment_no")
        == [(0,)] * row_count
    )


@pytest.mark.parametrize("tables", ["large_dir", "hostile_dir"])
def test_approx_active_accounts_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = run_sql(
        data_dir,
        f"""SELECT period_text, count(*) AS row_count, count(DISTINCT (tenant_id, nom)) AS accounts
            FROM (SELECT *, unnest([date_text[:7], date_text[:4], 'all']) AS period_text
                  FROM {MOVEMENTS_SQL} WHERE entry_date IS NOT NULL)
            GROUP BY 1 ORDER BY 1""",
    )
    assert collect_sorted_rows(
        accounts.approx_active_accounts(spark, str(data_dir))
    ) == [
        (
            row["period_text"],
            row["row_count"],
            pytest.approx(row["accounts"], rel=0.05, abs=2),
        )
        for row in exact_counts.to_pylist()
    ]


@pytest.mark.parametrize("tables", ["large_dir", "hostile_dir"])
def test_approx_quantile_rank_error_is_within_half_a_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    amounts = defaultdict(list)
    kind_by_keyword = {
        "paiement": "payment",
        "retour": "return",
        "avoir": "credit",
        "": "other",
    }
    for row in pq.read_table(data_dir / "ledger_rows.parquet").to_pylist():
        kind = next(
            kind
            for keyword, kind in kind_by_keyword.items()
            if keyword in row["libelle"].lower()
        )
        amounts[row["tenant_id"], kind].append(abs(row["total"]))
    estimates = collect_sorted_rows(
        accounts.approx_amount_quantiles(spark, str(data_dir))
    )
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(amounts[key])) for key in amounts
    )
    for tenant, kind, count, *quantiles in estimates:
        sorted_amounts = sorted(amounts[tenant, kind])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert value in sorted_amounts[max(min_rank - 1, 0) : max_rank]
