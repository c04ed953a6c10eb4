"""Tests for detecting, reporting and repairing corrupt published tables. All data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ardoise.operators.core.digests import find_mismatched_rows, row_hash
from ardoise.plans import publishing, refresh, sync
from ardoise.plans.repair import store_repair
from ardoise.sources.store import Store, VerificationError
from ardoise.sources.tables import LEDGER_ROWS, PRODUCT_ROWS
from tests.shop import sale_line
from tests.support import write_input_file, measured, money, collect_sorted_rows


@pytest.fixture
def published(shop):
    """Return a published shop with three product rows, the last with a null customer name."""
    records = [("Ana", "soap", None), ("Ana", None, "x"), (None, "gel", None)]
    columns = ("row_id", "nom", "produit", "reference")
    rows = [
        dict(zip(columns, (i, *record)), tenant_id=1)
        for i, record in enumerate(records)
    ]
    write_input_file(shop.data, PRODUCT_ROWS, rows)
    shop.publish()
    return shop


def files_of(shop, table_name, tenant_id):
    return sorted(
        shop.store.glob(f"published/{table_name}/*/tenant_id={tenant_id}/*.parquet")
    )


def tamper_with_published_copy(shop, table_name, tenant_id, transform):
    """Replace a published copy's files with the result of applying `transform` to its rows."""
    files = files_of(shop, table_name, tenant_id)
    original = pa.concat_tables(pq.ParquetFile(path).read() for path in files)
    for path in files:
        path.unlink()
    tampered = pa.Table.from_pylist(transform(original.to_pylist()), original.schema)
    pq.write_table(tampered, files[0].with_name("tampered.parquet"))


def test_repair_detects_corruption_with_equal_counts_and_sums_and_rewrites_only_affected_copies(
    published,
):
    def swap_values(rows):
        soap_row, reference_row, null_name_row = sorted(
            rows, key=lambda row: row["row_id"]
        )
        return [
            soap_row,
            reference_row | {"produit": "x", "reference": None},
            *[null_name_row] * 3,
        ]

    def shift_amounts(rows):
        return [row | {"total": money(2 * i)} for i, row in enumerate(rows)]

    tamper_with_published_copy(published, "product_rows", 1, swap_values)
    tamper_with_published_copy(published, "ledger_rows", 1, shift_amounts)
    files_of(published, "closing_balances", 2)[0].write_bytes(b"no longer Parquet")
    editions_before = published.editions()

    expected_report = [
        (1, "ledger_rows", "Ana", 1, 1, 1),
        (1, "ledger_rows", "Bo", 1, 1, 1),
        (1, "product_rows", "Ana", 1, 1, 2),
        (1, "product_rows", None, 0, 2, 1),
        (2, "closing_balances", "Cy", 1, 0, 1),
    ]
    assert collect_sorted_rows(
        store_repair(*published.places, tenant_id=2, dry_run=True)
    ) == [(2, "closing_balances", "Cy", 1, 0, 0)]
    assert collect_sorted_rows(store_repair(*published.places)) == expected_report
    assert {entry[:2] for entry in published.editions() - editions_before} == {
        row[:2] for row in expected_report
    }
    assert store_repair(*published.places).isEmpty()

    store = Store(*published.places)
    with measured(store.spark, "number of partitions read") as nodes:
        assert collect_sorted_rows(
            publishing.fetch(store, LEDGER_ROWS)
        ) == collect_sorted_rows(store.read(LEDGER_ROWS))
    # The published ledger now has three partition directories, of which only two are current.
    assert [
        num_partitions
        for description, num_partitions in nodes
        if "dynamicpruning" in description
    ] == [2]


def test_republishing_verifies_and_repairs_every_copy(published, monkeypatch):
    tamper_with_published_copy(published, "ledger_rows", 1, lambda rows: rows[:1])
    with monkeypatch.context() as patch, pytest.raises(VerificationError):
        patch.setattr(publishing, "_write_by_tenant", lambda *args: None)
        publishing.store_publish(*published.places)

    report_df = publishing.store_publish(*published.places).where(
        "table_name = 'ledger_rows'"
    )
    assert collect_sorted_rows(report_df, "tenant_id", "row_count", "verified") == [
        (1, 2, True),
        (2, 1, True),
    ]
    assert published.published(LEDGER_ROWS, "nom") == [("Ana",), ("Bo",), ("Cy",)]


def test_row_ids_stay_unique_after_syncing_from_modified_copy(published):
    # The tenant inserts a row whose ID collides with Cy's, and duplicates a row with a null name.
    overrides = {"row_id": 2, "libelle": "+"}
    tamper_with_published_copy(
        published, "ledger_rows", 1, lambda rows: [*rows, rows[0] | overrides]
    )
    tamper_with_published_copy(
        published,
        "product_rows",
        1,
        lambda rows: [row for row in rows * 2 if not row["nom"]],
    )
    sync.sync_from_published(Store(*published.places))
    published.download(1, "2", 1, sale_line(5), sale_line(6))
    refresh.statement_refresh(*published.places, tenant_id=1)
    row_ids, *names_and_labels = zip(
        *published.rows(LEDGER_ROWS, "row_id", "nom", "libelle")
    )
    assert len(set(row_ids)) == 5 and row_ids[0] == 2
    assert names_and_labels == [
        ("Cy", "Ana", "Ana", "Bo", "Bo"),
        ("Vente", "Vente", "+", *["Vente"] * 2),
    ]
    assert published.rows(PRODUCT_ROWS, "row_id", "nom") == [(3, None), (4, None)]


def test_digests_narrow_comparison_to_mismatched_buckets(strained):
    def with_hash_and_sign(df, sign):
        bucket_cols = (F.expr("id % 7 AS coarse"), F.expr("id % 1000 AS fine"))
        return df.select(
            "id",
            *bucket_cols,
            row_hash(["id"]).alias("hash"),
            F.lit(sign).alias("sign"),
        )

    source_df = strained.range(21_000)
    copy_df = (
        source_df.where("id <> 5")
        .union(strained.range(9, 10))
        .union(strained.range(9, 10))
    )
    candidates_df = find_mismatched_rows(
        with_hash_and_sign(source_df, -1).union(with_hash_and_sign(copy_df, 1)),
        [["coarse"], ["fine"]],
    )
    assert {row.id for row in candidates_df.collect()} == {
        5,
        7005,
        14_005,
        9,
        7009,
        14_009,
    }
