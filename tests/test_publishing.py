"""Tests for publishing per-tenant tables and exporting customer accounts to CSV."""

import csv
import io
from hashlib import sha256

import pytest

from ardoise.plans import publishing, refresh
from ardoise.sources.store import Store, Upsert, VerificationError
from ardoise.sources.tables import (
    CLOSING_BALANCES,
    CUSTOMER_KEYS,
    DIRECTORY_LISTING,
    LEDGER_ROWS,
    PRODUCT_ROWS,
)
from ardoise.streaming.directory import stream_directory_upsert
from ardoise.streaming.ledger import stream_product_append, stream_statement_refresh
from tests.shop import sale_line
from tests.support import write_input_file, make_df, money, collect_sorted_rows


@pytest.fixture
def places(spark, hostile_dir, tmp_path):
    return spark, str(hostile_dir), str(tmp_path / "store")


def test_publish_isolates_tenants_and_rewrites_only_changed_partitions(
    spark, places, tmp_path
):
    def list_published_dirs():
        return set(tmp_path.glob("store/published/*/*/tenant_id=*"))

    publishing.store_publish(*places)
    initial_dirs = list_published_dirs()
    updates_df = make_df(
        spark, CLOSING_BALANCES, [{"tenant_id": 2, "nom": "Ana", "solde": money(77)}]
    )
    Store(*places).commit(Upsert(CLOSING_BALANCES, updates_df))
    publishing.store_publish(*places)
    assert [path.parts[-3::2] for path in list_published_dirs() - initial_dirs] == [
        ("closing_balances", "tenant_id=2")
    ]

    # Tenants 1 and 2 share a store name; 3 has rows but no login; 7 has a login but no rows.
    store = Store(*places)
    for table in publishing.STORE_TABLES:
        for tenant_id in (1, 2, 7):
            tenant_df = publishing.read_published(store, tenant_id, table)
            assert collect_sorted_rows(tenant_df) == collect_sorted_rows(
                store.read(table, tenant_id)
            )
    assert publishing.read_published(store, 3, LEDGER_ROWS).isEmpty()


def test_copy_with_missing_rows_is_not_published(places, monkeypatch):
    original_write = publishing._write_by_tenant
    monkeypatch.setattr(
        publishing,
        "_write_by_tenant",
        lambda df, *args: original_write(df.where("nom <> 'Ana'"), *args),
    )
    with pytest.raises(VerificationError):
        publishing.store_publish(*places, tenant_id=1)
    assert not Store(*places).exists(publishing.PUBLISHED_TABLES)


def test_streams_publish_updated_tables(shop):
    shop.publish()
    listing_row = {
        "tenant_id": 1,
        "crawl_id": 1,
        "page_no": 1,
        "row_no": 1,
        "url": "/customer/3/",
    }
    write_input_file(shop.data, DIRECTORY_LISTING, [listing_row | {"nom": "Di"}])
    shop.download(1, "3", 1, sale_line(5))
    shop.batch(1, 1, "soap", nom="Di")
    for stream, table in [
        (stream_directory_upsert, CUSTOMER_KEYS),
        (stream_statement_refresh, LEDGER_ROWS),
        (stream_product_append, PRODUCT_ROWS),
    ]:
        stream(*shop.places)
        assert ("Di",) in shop.published(table, "nom")


def test_exporting_one_account_preserves_other_exports(shop):
    def get_export_editions():
        return dict(shop.rows(publishing.EXPORTS, "nom", "edition"))

    publishing.ledger_csv_export(*shop.places)
    before = get_export_editions()
    publishing.ledger_csv_export(*shop.places, tenant_id=1, nom="Ana")
    # Bo's statement has no transactions, so the reloaded account no longer has an export.
    shop.download(1, "2", 1)
    refresh.account_reload(*shop.places, tenant_id=1, nom="Bo")
    after = get_export_editions()
    assert (
        after.keys() == {"Ana", "Cy"} and after["Ana"] != before["Ana"] == after["Cy"]
    )
    store = Store(*shop.places)
    assert [
        row.csv_line for row in publishing.read_last_export(store, 2, "Cy").collect()
    ] == [
        "nom,date,reference,libelle,total,solde",
        "Cy,2020-01-01,,Vente,1.00,1.00",
    ]
    assert publishing.read_last_export(store, 1, "Bo").isEmpty()


def test_csv_export_round_trips_for_any_account_name(places, tmp_path):
    def read_part_files(directory):
        return b"".join(
            part.read_bytes() for part in sorted(directory.glob("part-*"))
        ).decode()

    publishing.ledger_csv_export(*places, csv_dir=str(tmp_path / "all"))
    store = Store(*places)
    columns = ["nom", "date_text", "reference", "libelle", "total", "solde"]
    for i, nom in enumerate(["Ana", "ana", 'Foyer "X", Y', "a/b\n", "李", ""]):
        export_dir = tmp_path / str(i)
        assert (
            publishing.write_export(store, 1, nom, str(export_dir))
            == f"{nom}_ventes.csv"
        )
        csv_text = read_part_files(export_dir)
        digest = sha256(nom.encode()).hexdigest()
        assert (
            read_part_files(tmp_path / "all" / "tenant_id=1" / f"account={digest}")
            == csv_text
        )
        header, *records = csv.reader(io.StringIO(csv_text, newline=""))
        stored_rows = [
            row[1:]
            for row in collect_sorted_rows(
                store.read(LEDGER_ROWS, 1), "row_id", *columns
            )
        ]
        assert header == ["nom", "date", *columns[2:]]
        assert records == [
            ["" if value is None else str(value) for value in row]
            for row in stored_rows
            if row[0] == nom
        ]
        assert records
