"""Tests for the query plans that large tables rely on and for spreading hot keys across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from ardoise.operators.accounts import split_ledger_into_blocks, with_sequence_number
from ardoise.operators.core import blocks, bloom
from ardoise.operators.core.joins import (
    MAX_RANGED,
    scan_filter,
    bloom_left_join,
    skew_join,
)
from ardoise.operators.ledger_audits import recompute_balances
from ardoise.operators.statements import ParsedStatements
from ardoise.plans import accounts, downloads, products
from ardoise.plans.posting import filter_statement_words
from ardoise.settings import BLOCK_ROWS
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Store
from ardoise.sources.tables import CLOSING_BALANCES, STATEMENT_WORDS
from ardoise.streaming.runner import batch_tenant_filter
from tests.support import HEADER, write_input_file, measured, collect_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with a fixed shuffle partition count, and AQE and auto-broadcast off."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS, "100")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def ledger(wide):
    """Return a skewed ledger in which half of the rows belong to one account."""
    nom_expr = "if(id % 2 = 0, 'walk-in', CAST(id % 999 AS string)) AS nom"
    return wide.range(NUM_ROWS).selectExpr(
        "id AS row_id", "id % 2 AS tenant_id", nom_expr
    )


def assert_no_task_skew(df):
    """Assert that all rows are present and that no final-stage task handles 15% or more of them."""
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    assert len(partition_ids) == NUM_ROWS
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist()) < 0.15 * NUM_ROWS
    )


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_sequence_numbering_avoids_skew_on_hot_account(ledger):
    assert_no_task_skew(with_sequence_number(ledger))


def test_blocks_are_balanced_for_sparse_row_ids(ledger):
    sparse_df = ledger.withColumn(
        "row_id", F.expr("(row_id - 9000) * shiftleft(1L, 40)")
    )
    result_df = with_sequence_number(sparse_df)
    assert_no_task_skew(result_df)
    assert collect_sorted_rows(result_df, "nom", "seq") == collect_sorted_rows(
        with_sequence_number(ledger), "nom", "seq"
    )
    # A task sorts either one block's rows or one aggregate row per block of an account.
    hot_blocks_df = (
        split_ledger_into_blocks(sparse_df)
        .where("nom = 'walk-in'")
        .groupBy(blocks.BLOCK_COLUMN)
        .count()
    )
    block_sizes = [size for _, size in hot_blocks_df.collect()]
    assert max(block_sizes) < 5 * 100 and len(block_sizes) < 1.5 * NUM_ROWS / 2 / 100


def test_recompute_balances_avoids_skew_on_single_day_of_distinct_amounts(ledger):
    single_day_df = ledger.selectExpr(
        "*",
        "'2024-01-01' AS date_text",
        "if(row_id = 0, 'Retour', 'Paiement') AS libelle",
        f"CAST(if(row_id = 0, {sum(range(0, NUM_ROWS, 2))}, row_id) AS decimal(18,2)) AS total",
        "0.00 AS solde",
    )
    result_df = recompute_balances(single_day_df)
    assert_no_task_skew(result_df)
    assert result_df.where("suppressed").count() == NUM_ROWS / 2 - 1


def test_micro_batch_tenant_filter_is_pushed_down(spark, data_root, capsys):
    tenant_filter = batch_tenant_filter(spark.range(6).selectExpr("3 AS tenant_id"))
    balances_df = (
        Store(spark, data_root / "sf0.01").read(CLOSING_BALANCES).where(tenant_filter)
    )
    assert "EqualTo(tenant_id,3)" in capture_plan(balances_df, capsys)


def test_joins_avoid_skew_on_hot_account_and_null_keys(ledger):
    counts_df = ledger.groupBy("nom").count()
    assert_no_task_skew(skew_join(ledger, counts_df, ["nom"], by=["row_id"]))
    null_keys_df = ledger.withColumn("nom", F.expr("nullif(nom, 'walk-in')"))
    assert_no_task_skew(
        skew_join(null_keys_df, counts_df, ["nom"], "left", by=["row_id"])
    )
    blocked_df = blocks.assign_blocks(ledger, "row_id")
    assert_no_task_skew(
        blocks.join_block_aggregates(
            blocked_df,
            blocks.aggregate_blocks(blocked_df, ["nom"], F.count("*")),
            ["nom"],
        )
    )


def test_parsing_avoids_skew_on_single_statement_of_equal_same_day_amounts(wide):
    transaction_expr = (
        "'2024-01-01 - ' || if(id = 7, 'Retour', 'Paiement') || ' 1,00 0,00'"
    )
    words_df = wide.range(NUM_ROWS + 1).selectExpr(
        "1L AS statement_id",
        "CAST(id div 50 AS int) AS page_no",
        "CAST(id % 50 AS int) AS word_no",
        f"if(id = 0, '{HEADER}', {transaction_expr}) AS word",
        "CAST(id % 50 AS double) AS top_pos",
    )
    result_df = ParsedStatements(words_df).ledger
    assert_no_task_skew(result_df)
    assert result_df.where("suppressed AND solde = -1").count() == NUM_ROWS - 7


def test_single_account_filter_is_pushed_down(spark, data_root, capsys):
    summary_df = accounts.account_summary(
        spark, str(data_root / "sf0.01"), tenant_id=3, nom="Ana"
    )
    plan = capture_plan(summary_df, capsys)
    assert (
        len(
            re.findall(
                r"PushedFilters:.*EqualTo\(tenant_id,3\), EqualTo\(nom,Ana\)", plan
            )
        )
        == 2
    )
    assert "date_text" not in plan and "partial_sum" in plan


def test_few_statement_ids_are_pushed_down_as_in_filter(spark, data_root, capsys):
    words_df = Store(spark, data_root / "sf0.01").read(STATEMENT_WORDS)
    words_df = filter_statement_words(words_df, spark.range(2, 4).toDF("statement_id"))
    assert "PushedFilters: [In(statement_id, [2,3])]" in capture_plan(words_df, capsys)


def test_many_statement_ids_are_pushed_down_as_range_filters(spark, tmp_path, capsys):
    write_input_file(
        tmp_path, STATEMENT_WORDS, [{"statement_id": i} for i in range(10_000)]
    )
    store = Store(spark, tmp_path)
    ids_df = (
        spark.range(100, 700, 2).union(spark.range(9000, 9400)).toDF("statement_id")
    )
    words_df = filter_statement_words(store.read(STATEMENT_WORDS), ids_df)
    assert (
        "Or(And(GreaterThanOrEqual(statement_id,100),LessThanOrEqual(statement_id,698))"
        in (capture_plan(words_df, capsys))
    )
    assert collect_sorted_rows(words_df, "statement_id") == collect_sorted_rows(ids_df)


def test_selecting_one_percent_of_scattered_statements_shuffles_under_three_percent_of_words(
    wide,
):
    id_expr = "xxhash64(id div 4) AS statement_id"
    words_df = materialize(
        wide.range(400_000).selectExpr(id_expr, "int(id % 4) AS page_no")
    )
    ids_df = materialize(wide.range(0, 400_000, 400).selectExpr(id_expr))
    with measured(wide, "shuffle records written") as exchanges:
        matched_rows = collect_sorted_rows(filter_statement_words(words_df, ids_df))
    assert 4000 < sum(records for _, records in exchanges) < 0.03 * 400_000
    assert matched_rows == collect_sorted_rows(words_df.join(ids_df, "statement_id"))


@pytest.mark.parametrize(
    "max_blocks, most_let_through", [(2**20, 0.005), (30, 0.3), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, most_let_through
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    df = spark.range(103_000).selectExpr(
        "id % 7 AS tenant_id", "string(id) AS nom", "id"
    )
    filtered_df = bloom.apply_bloom_filter(
        df, df.where("id < 3000"), ["tenant_id", "nom"]
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 3000)", "count_if(id >= 3000)"
    ).first()
    assert filtered_df.columns == df.columns and true_positives == 3000
    assert false_positives <= most_let_through * 100_000


@pytest.mark.parametrize("max_blocks, most_shuffled", [(2**20, 0.1), (1, 1.1)])
def test_bloom_left_join_matches_left_join_and_avoids_shuffling_unmatched_rows(
    spark, monkeypatch, max_blocks, most_shuffled
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    df = spark.range(NUM_ROWS).selectExpr("nullif(id div 2, 0) AS key", "id")
    lookup_df = materialize(
        spark.range(0, NUM_ROWS, 50).selectExpr("nullif(id, 0) AS key", "-id AS note")
    )
    with measured(spark, "shuffle records written") as exchanges:
        joined_rows = collect_sorted_rows(bloom_left_join(df, lookup_df, ["key"]))
    assert joined_rows == collect_sorted_rows(df.join(lookup_df, "key", "left"))
    assert sum(records for _, records in exchanges) < most_shuffled * NUM_ROWS


def test_scan_filter_matches_every_non_null_id(spark):
    edge_cases_df = spark.sql(
        f"SELECT explode(array({-(2**63)}L, {2**63 - 1}L, NULL)) AS id"
    )
    for count in (0, 600, MAX_RANGED + 1):
        ids_df = (
            spark.range(count).selectExpr("id * id * id AS id").union(edge_cases_df)
        )
        assert ids_df.dropna().where(scan_filter(ids_df).condition).count() == count + 2


def test_unusable_download_filter_is_pushed_down(spark, data_root, capsys):
    plan = capture_plan(
        downloads.latest_statements(spark, str(data_root / "sf0.01")), capsys
    )
    assert "GreaterThanOrEqual(size_bytes,1000)" in plan and "file_path" not in plan


@pytest.mark.parametrize("job", [accounts.top_debtors, products.top_products])
def test_top_n_limit_is_applied_before_shuffle(spark, data_root, capsys, job):
    assert "row_number(), 10, Partial" in capture_plan(
        job(spark, str(data_root / "sf0.01")), capsys
    )
