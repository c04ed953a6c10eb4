"""Test partition, bucket and row group pruning on a compacted ledger of synthetic rows."""

import re
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ardoise.plans import accounts
from ardoise.plans.ledger_changes import commit_ledger
from ardoise.settings import BLOCK_ROWS
from ardoise.sources.layout import z_order
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Replace, Store
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    LEDGER_ROWS,
    PRODUCT_ROWS,
    REFRESH_REQUESTS,
)
from tests.support import (
    write_input_file,
    make_df,
    measured,
    collect_sorted_rows,
    session_with,
)

NUM_ROWS = 120_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that writes 100-row row groups, giving the test ledger five buckets."""
    return session_with(
        spark, {BLOCK_ROWS: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture(scope="module")
def books(session, tmp_path_factory):
    """Write a compacted ledger: eight years, 40 tenants and a third of the rows in one account."""
    data_dir = tmp_path_factory.mktemp("layout")
    session.range(NUM_ROWS).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 0, pmod(hash(id), 40)) + 0L AS tenant_id",
        "if(id % 3 = 0, 'walk-in', 'name ' || id % 50) AS nom",
        "string(date_add('2017-01-01', pmod(hash(id, 1), 2922))) AS date_text",
    ).write.parquet(str(data_dir / "ledger_rows.parquet"))
    request = {
        "request_id": 1,
        "tenant_id": 7,
        "requested_at": datetime(2025, 1, 2),
        "choice": "4",
    }
    write_input_file(
        data_dir,
        REFRESH_REQUESTS,
        [request | {"args": ["name 1", "2017-01-01", "2025-01-01"]}],
    )
    Store(session, data_dir, data_dir / "store").compact(LEDGER_ROWS)
    return data_dir


@pytest.fixture
def places(session, books, tmp_path):
    """Return the session and paths of a new store initialized from the compacted ledger."""
    first_commit = tmp_path / "_commits" / "0000000001.json"
    first_commit.parent.mkdir()
    first_commit.write_text(
        (books / "store" / "_commits" / first_commit.name).read_text()
    )
    return session, str(books), str(tmp_path)


def replace_accounts(places, condition):
    """Overwrite the accounts that match ``condition``, keeping only their rows from 2020."""
    store = Store(*places)
    existing_df = store.read(LEDGER_ROWS).where(condition)
    retained_df = existing_df.where("date_text LIKE '2020%'")
    commit_ledger(
        store,
        materialize(retained_df),
        materialize(existing_df.select(ACCOUNT_KEY).distinct()),
    )
    return store


def read_original_ledger(places):
    return Store(*places[:2]).read(LEDGER_ROWS)


def get_scanned_files(df):
    """Return the paths of the Parquet files that the DataFrame's scans assign to tasks."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    paths = set()
    for scan in (scans.apply(i) for i in range(scans.size())):
        if "parquet" in scan.nodeName():
            for partition in scan.inputRDD().partitions():
                paths |= {
                    Path(urlparse(file.urlEncodedPath()).path)
                    for file in partition.files()
                }
    return paths


def test_account_lookup_scans_one_base_file_and_one_delta_partition(books, places):
    assert len(list(books.glob("store/ledger_rows/*/*/*.parquet"))) == 8 * 5
    store = replace_accounts(places, "nom = 'name 2'")
    account_df = store.read(LEDGER_ROWS, 7, "name 1")
    scanned_files = get_scanned_files(account_df)
    assert sum(path.is_relative_to(books) for path in scanned_files) == 1
    assert len({path.parent.name for path in scanned_files}) == 1
    assert collect_sorted_rows(account_df) == collect_sorted_rows(
        read_original_ledger(places).where("tenant_id = 7 AND nom = 'name 1'")
    )
    assert store.read(LEDGER_ROWS, 0, "walk-in").count() == NUM_ROWS / 3


def test_customer_ledger_uses_dynamic_partition_pruning(session, places):
    with measured(session, "number of files read") as node_metrics:
        row_count = accounts.customer_ledger(*places).count()
    assert (
        row_count
        == read_original_ledger(places)
        .where("tenant_id = 7 AND nom = 'name 1'")
        .count()
        > 0
    )
    scans = [
        (node, num_files)
        for node, num_files in node_metrics
        if "date_text" in node and "pharmacy_" in node
    ]
    assert scans and all(
        "dynamicpruning" in node and num_files == 5 for node, num_files in scans
    )


def test_replacing_accounts_shuffles_only_keys_and_keeps_skewed_account_split(
    books, places
):
    ledger_df = replace_accounts(places, "nom = 'name 2'").read(LEDGER_ROWS)
    plan = ledger_df._jdf.queryExecution().executedPlan().toString()
    join_to_scan_match = re.search(
        r"ShuffledHashJoin.*?LeftAnti(.*?)Bucketed: true", plan, re.S
    )
    assert (
        "Exchange" not in join_to_scan_match[1] and "Sort" not in join_to_scan_match[1]
    )

    partition_counts_df = ledger_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("nom") == "walk-in")
    )
    fractions = [
        count / (NUM_ROWS / 3) for _, count in partition_counts_df.collect() if count
    ]
    assert len(fractions) >= 3 and max(fractions) < 0.5


def test_deltas_accumulate_until_their_size_triggers_compaction(places):
    def get_edition_dirs(store):
        return {Path(name).parts[-3] for name in store.read(LEDGER_ROWS).inputFiles()}

    for condition in ("tenant_id = 3", "nom IN ('walk-in', 'name 4')"):
        store = replace_accounts(places, condition)
    deleted_condition = (
        "(nom IN ('walk-in', 'name 4') OR tenant_id = 3) AND date_text NOT LIKE '2020%'"
    )
    expected = collect_sorted_rows(
        read_original_ledger(places).where(f"NOT ({deleted_condition})"), "row_id"
    )
    assert (
        collect_sorted_rows(store.read(LEDGER_ROWS), "row_id") == expected
        and len(get_edition_dirs(store)) > 3
    )

    labelled_df = store.read(LEDGER_ROWS).withColumn(
        "libelle", F.expr("md5(string(row_id))")
    )
    large_update_df = materialize(labelled_df.where("tenant_id > 5"))
    commit_ledger(
        store,
        large_update_df,
        materialize(large_update_df.select(ACCOUNT_KEY).distinct()),
    )
    assert (
        collect_sorted_rows(store.read(LEDGER_ROWS), "row_id") == expected
        and len(get_edition_dirs(store)) == 1
    )


def test_date_filter_is_pushed_down_and_date_or_tenant_filter_skips_most_row_groups(
    books, places, capsys
):
    march_df = accounts.account_movements(
        *places, start=date(2021, 3, 1), end=date(2021, 3, 31)
    )
    march_df.explain("formatted")
    pushed_filters = "GreaterThanOrEqual(date_text,2021-03-01), LessThanOrEqual(date_text,2021-03-31)"
    assert pushed_filters in capsys.readouterr().out
    assert (
        march_df.count()
        == read_original_ledger(places).where("date_text LIKE '2021-03-%'").count()
    )

    def get_scanned_fraction(column, low, high):
        footers = map(pq.read_metadata, books.glob("store/ledger_rows/*/*/*.parquet"))
        row_groups = [
            footer.row_group(i)
            for footer in footers
            for i in range(footer.num_row_groups)
        ]
        column_stats = [
            group.column(LEDGER_ROWS.columns.index(column)).statistics
            for group in row_groups
        ]
        return sum(
            stats.min <= high and low <= stats.max for stats in column_stats
        ) / len(row_groups)

    assert get_scanned_fraction("date_text", "2021-03-01", "2021-03-31") < 1 / 3
    assert get_scanned_fraction("tenant_id", 21, 21) < 1 / 3


def test_z_order_interleaves_bits(spark):
    assert spark.range(1).select(z_order(F.lit(0b101100), F.lit(0b000111))).first()[
        0
    ] == (0b10_00_10_11_01_01)


@pytest.mark.parametrize("written_whole", [False, True])
def test_replace_distinguishes_null_name_from_empty_string(
    spark, tmp_path, written_whole
):
    rows = [
        {"row_id": i, "tenant_id": 1, "nom": nom}
        for i, nom in enumerate([None, "", None])
    ]
    write_input_file(tmp_path, PRODUCT_ROWS, rows[:2])
    store = Store(spark, tmp_path, tmp_path / "the owner's store")
    if written_whole:
        store.compact(PRODUCT_ROWS)
    replacement_df = make_df(spark, PRODUCT_ROWS, rows[2:])
    store.commit(Replace(PRODUCT_ROWS, replacement_df, keys=replacement_df))
    assert collect_sorted_rows(store.read(PRODUCT_ROWS), "row_id", "nom") == [
        (1, ""),
        (2, None),
    ]
