"""Tests for pooled editions, where many tenants share a few files. All data is synthetic."""

import pyarrow.parquet as pq

from ardoise.plans import concurrent, publishing, sync
from ardoise.plans.repair import store_repair
from ardoise.settings import MAX_TENANT_DIRS
from ardoise.sources import tables
from ardoise.sources.store import Store
from ardoise.sources.tables import CLOSING_BALANCES, LEDGER_ROWS
from ardoise.streaming.landings import stream_post_and_publish
from tests.shop import closing_balance_line, sale_line
from tests.support import write_input_file, money, collect_sorted_rows, session_with


def pool(shop):
    """Configure the shop to pool every edition that covers both of its tenants."""
    spark, *dirs = shop.places
    shop.places = (session_with(spark, {MAX_TENANT_DIRS: "1"}), *dirs)


def list_tenant_dirs(shop):
    return sorted(
        path.parts[-3::2] for path in shop.store.glob("published/*/*/tenant_id=*")
    )


def test_single_tenant_job_preserves_pooled_copies_of_other_tenants(shop):
    pool(shop)
    write_input_file(shop.data, tables.LISTING_PAGES, [])
    shop.download(1, "1", 1, sale_line(5), sale_line(6), closing_balance_line(11))
    shop.publish()
    assert not list_tenant_dirs(shop)
    metrics_df = concurrent.concurrent_refresh(*shop.places, job_no=1, jobs=2)
    assert collect_sorted_rows(metrics_df) == [(1, 2, 3, 2, 12, 12)]
    changed_tables = ("closing_balances", "ledger_rows")
    assert list_tenant_dirs(shop) == [(name, "tenant_id=1") for name in changed_tables]
    expected_ledger = [("Ana", 5), ("Ana", 11), ("Bo", 1), ("Cy", 1)]
    assert shop.published(LEDGER_ROWS, "nom", "solde") == expected_ledger


def test_corruption_in_pooled_files_is_reported_and_repaired(shop):
    pool(shop)
    shop.publish()
    for path in list(shop.store.glob("pooled/ledger_rows/*/pool=*/*.parquet")):
        rows = pq.ParquetFile(path).read()
        keep_mask = [nom != "Bo" for nom in rows["nom"].to_pylist()]
        pq.write_table(rows.filter(keep_mask), path.with_name(f"tampered-{path.name}"))
        path.unlink()
    assert collect_sorted_rows(store_repair(*shop.places)) == [
        (1, "ledger_rows", "Bo", 1, 0, 1)
    ]
    assert list_tenant_dirs(shop) == [("ledger_rows", "tenant_id=1")]
    assert shop.published(LEDGER_ROWS, "nom") == [("Ana",), ("Bo",), ("Cy",)]


def test_sync_reads_only_latest_pooled_edition(shop):
    pool(shop)
    shop.register()
    write_input_file(shop.data, tables.LISTING_PAGES, [])
    shop.download(1, "1", 1, sale_line(5), closing_balance_line(5))
    shop.download(2, "1", 1, sale_line(7), closing_balance_line(7), tenant_id=2)
    shop.batch(1, 1, "soap", solde_final=9)
    report_df = sync.store_sync(*shop.places).where(
        "table_name = 'ledger_rows' AND tenant_id = 2"
    )
    expected_stages = [("directory", 1), ("products", 7), ("statements", 7)]
    assert collect_sorted_rows(report_df, "stage", "amount_sum") == expected_stages
    assert len(list(shop.store.glob("pooled/ledger_rows/edition=*"))) == 2
    assert shop.published(CLOSING_BALANCES, "nom", "solde") == [
        ("Ana", 9),
        ("Bo", 1),
        ("Cy", 7),
    ]


def test_stream_publishes_pooled_copies(shop):
    pool(shop)
    shop.register()
    shop.download(1, "1", 1, sale_line(5), closing_balance_line(5))
    shop.download(2, "1", 1, sale_line(7), closing_balance_line(7), tenant_id=2)
    result_df = stream_post_and_publish(*shop.places).where("seq = 1")
    assert collect_sorted_rows(result_df, "nom", "solde") == [
        ("Ana", 5),
        ("Bo", 1),
        ("Cy", 7),
    ]
    assert not list_tenant_dirs(shop)


def add_pharmacies(shop, tenant_ids):
    base_row = {
        "nom": "Di",
        "date_text": "2020-01-01",
        "libelle": "Vente",
        "solde": money(1),
    }
    rows = [
        base_row | {"tenant_id": i, "row_id": i, "total": money(i)} for i in tenant_ids
    ]
    write_input_file(shop.data, LEDGER_ROWS, rows)
    write_input_file(
        shop.data,
        tables.PHARMACIES,
        [row | {"login_email": "a@example.org"} for row in rows],
    )


def test_publishing_many_tenants_writes_few_files_and_supports_single_tenant_reads(
    shop,
):
    add_pharmacies(shop, range(10, 410))
    shop.publish()
    assert len(list(shop.store.glob("*/ledger_rows/*/*/*.parquet"))) < 50
    tenant_df = publishing.read_published(Store(*shop.places), 77, LEDGER_ROWS)
    assert (
        collect_sorted_rows(tenant_df, "tenant_id", "total") == [(77, 77)]
        and len(tenant_df.inputFiles()) <= 2
    )
    editions_before = shop.editions()
    publishing.store_publish(*shop.places)
    assert shop.editions() == editions_before


def test_exporting_many_tenants_writes_few_files(shop):
    add_pharmacies(shop, range(10, 410))
    publishing.ledger_csv_export(*shop.places)
    assert len(list(shop.store.glob("*/export_records/*/*/*.parquet"))) < 50
    records = publishing.read_last_export(Store(*shop.places), 77, "Di").collect()
    assert [row.csv_line for row in records[1:]] == ["Di,2020-01-01,,Vente,77.00,1.00"]
