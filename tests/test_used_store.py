"""Test that jobs behave correctly on a store already modified by other jobs."""

from datetime import date

import pytest

from ardoise.plans import accounts, audits, history, products, publishing, refresh, sync
from ardoise.plans.posting import POSTED_STATEMENTS
from ardoise.plans.statements import REJECTED_LINES
from ardoise.sources import tables
from ardoise.sources.store import Replace, Store
from ardoise.streaming.ledger import stream_account_totals
from tests.shop import closing_balance_line, sale_line
from tests.support import (
    write_input_file,
    collect_sorted_rows,
    session_with,
    make_word_rows,
)


@pytest.fixture(scope="module")
def used(spark, data_root, tmp_path_factory):
    """Return job arguments for the sample store after a stream, a full refresh and an append."""
    job_args = (spark, str(data_root / "sf0.01"), str(tmp_path_factory.mktemp("used")))
    for job in (stream_account_totals, refresh.full_refresh, products.product_append):
        job(*job_args)
    return job_args


def test_processed_customers_match_posted_customers(used):
    store = Store(*used)
    processed_df = store.read(refresh.CUSTOMER_OUTCOMES).where("outcome = 'processed'")
    posted_keys = collect_sorted_rows(
        store.read(POSTED_STATEMENTS), *tables.ACCOUNT_KEY
    )
    assert (
        posted_keys
        and collect_sorted_rows(processed_df, *tables.ACCOUNT_KEY) == posted_keys
    )


def test_movements_of_superseded_statements_are_not_parsed(used):
    store = Store(*used)
    rejected_df = store.read(REJECTED_LINES)
    posted_df = store.read(POSTED_STATEMENTS)
    assert (
        not rejected_df.isEmpty()
        and rejected_df.join(posted_df, "statement_id", "left_anti").isEmpty()
    )


@pytest.mark.parametrize("table", [tables.LEDGER_ROWS, tables.PRODUCT_ROWS])
def test_new_rows_get_consecutive_ids(used, table):
    max_input_id = max(collect_sorted_rows(Store(*used[:2]).read(table), "row_id"))[0]
    new_ids = collect_sorted_rows(
        Store(*used).read(table).where(f"row_id > {max_input_id}"), "row_id"
    )
    assert new_ids and new_ids == [
        (max_input_id + offset,) for offset in range(1, len(new_ids) + 1)
    ]


@pytest.mark.parametrize(
    "job",
    [
        audits.ledger_rebalance,
        audits.unusual_movements,
        audits.duplicate_movements,
        products.product_price_audit,
    ],
)
def test_report_keys_are_unique_and_non_null(used, job):
    keys = job(*used).toArrow()[0].to_pylist()
    assert keys and None not in keys and len(set(keys)) == len(keys)


def test_streaming_totals_match_batch_summary_after_refresh(used):
    common_columns = [
        *tables.ACCOUNT_KEY,
        "row_count",
        "total_sales",
        "total_payments",
        "total_credits",
    ]
    expected = collect_sorted_rows(
        accounts.account_summary(*used), *common_columns, "closing_computed"
    )
    assert (
        collect_sorted_rows(stream_account_totals(*used), *common_columns, "balance")
        == expected
    )
    version = Store(*used).version
    stream_account_totals(*used)
    assert Store(*used).version == version


def test_fully_refreshed_ledger_is_read_without_join_or_input_scan(used, capsys):
    Store(*used).read(tables.LEDGER_ROWS).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("Location:") == 1
        and "ledger_rows.parquet" not in plan
        and "Join" not in plan
    )


@pytest.fixture(scope="module")
def partly_refreshed(spark, data_root, tmp_path_factory):
    job_args = (
        spark,
        str(data_root / "sf0.01"),
        str(tmp_path_factory.mktemp("partly")),
    )
    store = Store(*job_args)
    refreshed_df = store.read(tables.LEDGER_ROWS, 3)
    store.commit(Replace(tables.LEDGER_ROWS, refreshed_df, keys=refreshed_df))
    return job_args


@pytest.mark.parametrize(
    "job",
    [accounts.account_summary, accounts.receivables_aging, accounts.payment_allocation],
)
def test_partly_refreshed_ledger_is_scanned_at_most_twice(spark, partly_refreshed, job):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    status_store = session._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = get_last_execution_id() + 1
    job(session, *partly_refreshed[1:]).collect()
    scan_count = 0
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions = (nodes.apply(i).desc() for i in range(nodes.size()))
        scan_count += sum("ledger_rows.parquet" in text for text in descriptions)
    assert 1 <= scan_count <= 2


@pytest.mark.parametrize("batch_day", [1, 9])
def test_statements_and_batches_set_closing_balance_in_job_order(shop, batch_day):
    shop.download(1, "1", 5, closing_balance_line(5))
    shop.batch(1, batch_day, solde_final=7)
    for _ in range(2):
        assert collect_sorted_rows(
            refresh.closing_upsert(*shop.places, tenant_id=1)
        ) == [
            (1, "Ana", 5, 1, "replaced"),
            (1, "Bo", 1, None, "kept"),
        ]
        products.product_append(*shop.places)
        assert shop.balances()[1] == [("Ana", 7), ("Bo", 1), ("Cy", 1)]


def test_append_after_replace_adds_remaining_batches_and_all_closing_balances(shop):
    shop.batch(1, 1, "old")
    shop.batch(2, 2, "new", None, "newer", solde_final=7)
    shop.batch(3, 3, "other", solde_final=9, nom="Cy", tenant_id=2)
    products.product_replace(*shop.places, tenant_id=1)
    products.product_append(*shop.places, tenant_id=1)
    product_rows = shop.rows(tables.PRODUCT_ROWS, "row_id", "entry_no", "produit")
    assert product_rows == [(1, 1, "new"), (2, 3, "newer"), (3, 1, "old")]
    assert shop.balances()[1] == [("Ana", 7), ("Bo", 1), ("Cy", 1)]


def test_named_customer_refresh_applies_regardless_of_previous_postings(shop):
    shop.request(7, "Ana")
    shop.download(
        1, "1", 1, sale_line(2), sale_line(3), closing_balance_line(5), request_id=7
    )
    shop.download(2, "1", 9, sale_line(9), closing_balance_line(9))
    refresh.statement_refresh(*shop.places)
    for rows_deleted in (1, 2):
        report_df = refresh.named_customer_refresh(*shop.places).drop(
            "start_date", "end_date"
        )
        assert collect_sorted_rows(report_df) == [
            (1, "Ana", 7, 1, rows_deleted, 2, 5, 5)
        ]
    refresh.statement_refresh(*shop.places)
    assert [balances[0] for balances in shop.balances()] == [("Ana", 9), ("Ana", 9)]


def test_account_reload_republishes_and_exports_only_requested_customer(shop, tmp_path):
    write_input_file(
        shop.data, tables.PHARMACIES, [{"tenant_id": 1, "login_email": "a@example.org"}]
    )
    shop.download(1, "1", 1, sale_line(2))
    shop.download(2, "2", 1, sale_line(4))
    refresh.statement_refresh(*shop.places)
    publishing.store_publish(*shop.places)
    for statement_id in (1, 2):
        second_page = make_word_rows(
            statement_id, [], [sale_line(3), closing_balance_line(5)]
        )
        write_input_file(shop.data, tables.STATEMENT_WORDS, second_page)

    csv_dir = tmp_path / "csv"
    export_df = refresh.account_reload(
        *shop.places, tenant_id=1, nom="Ana", csv_dir=str(csv_dir)
    )
    expected_lines = [
        "nom,date,reference,libelle,total,solde",
        "Ana,2025-01-01,,Vente,2.00,2.00",
        "Ana,2025-01-01,,Vente,3.00,5.00",
    ]
    assert collect_sorted_rows(export_df) == [
        (1, "Ana", line_no, 1, 1, "Ana_ventes.csv", line)
        for line_no, line in enumerate(expected_lines)
    ]
    assert [path.read_text().splitlines() for path in csv_dir.glob("*/*/part-*")] == [
        expected_lines
    ]
    assert shop.balances()[0] == [("Ana", 2), ("Ana", 5), ("Bo", 4), ("Cy", 1)]
    store = Store(*shop.places)
    assert [
        row.csv_line for row in publishing.read_export(store, 1, "Ana").collect()
    ] == expected_lines
    published_df = publishing.read_published(store, 1, tables.CLOSING_BALANCES)
    assert collect_sorted_rows(published_df, "nom", "solde") == [("Ana", 5), ("Bo", 1)]


def test_sync_rerun_for_one_pharmacy_rebuilds_missing_published_files(shop, tmp_path):
    pharmacy_rows = [
        {"tenant_id": tenant_id, "login_email": "a@example.org"} for tenant_id in (1, 2)
    ]
    write_input_file(shop.data, tables.PHARMACIES, pharmacy_rows)
    write_input_file(shop.data, tables.LISTING_PAGES, [])
    shop.download(1, "1", 9, sale_line(5), closing_balance_line(5), tenant_id=2)
    shop.batch(1, 1, "soap", solde_final=7, nom="Cy", tenant_id=2)

    def get_closing_totals_by_stage(report_df):
        closings_df = report_df.where(
            "tenant_id = 2 AND table_name = 'closing_balances'"
        )
        return dict(collect_sorted_rows(closings_df, "stage", "amount_sum"))

    first_run_df = sync.store_sync(*shop.places)
    assert get_closing_totals_by_stage(first_run_df) == {
        "directory": 1,
        "statements": 5,
        "products": 7,
    }
    editions_before = shop.rows(
        publishing.PUBLISHED_TABLES, "tenant_id", "table_name", "edition"
    )

    for path in tmp_path.glob("store/published/ledger_rows/*/tenant_id=2/*.parquet"):
        path.unlink()
    rerun_df = sync.store_sync(*shop.places, tenant_id=2)
    ledger_counts = collect_sorted_rows(
        rerun_df.where("table_name = 'ledger_rows'"), "stage", "row_count"
    )
    assert dict(ledger_counts) == {"directory": 0, "statements": 1, "products": 1}
    final_stage_filter = "stage = 'products' AND tenant_id = 2"
    assert collect_sorted_rows(
        rerun_df.where(final_stage_filter)
    ) == collect_sorted_rows(first_run_df.where(final_stage_filter))
    editions_after = shop.rows(
        publishing.PUBLISHED_TABLES, "tenant_id", "table_name", "edition"
    )
    assert editions_after[:4] == editions_before[:4]


def test_newer_short_statement_overrides_only_its_own_date_range(shop):
    def make_period(start_day, end_day):
        return {
            "start_date": date(2024, 1, start_day),
            "end_date": date(2024, 1, end_day),
        }

    def make_sale_lines(*days):
        return [f"2024-01-{day:02d} - Vente {day},00 0,00" for day in days]

    shop.download(
        1,
        "1",
        1,
        "Solde initial : 100,00",
        *make_sale_lines(9, 2, 5, 6),
        **make_period(1, 10),
    )
    shop.download(2, "1", 2, *make_sale_lines(4, 4, 8, 32), **make_period(4, 6))
    shop.download(3, "1", 3, *make_sale_lines(12), **make_period(12, 12))
    stitched_df = history.stitched_ledger(*shop.places, tenant_id=1)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            stitched_df, "entry_date", "seq", "statement_id", "solde"
        )
    ] == [
        (1, 1, 102),
        (2, 2, 106),
        (3, 2, 110),
        (4, 1, 119),
        (1, 3, 12),
    ]
    assert shop.rows(history.MISDATED_MOVEMENTS, "date_text", "reason") == [
        ("2024-01-08", "outside_period"),
        ("2024-01-32", "impossible_date"),
    ]


def test_key_migration_migrates_or_quarantines_every_row(shop):
    # An earlier crawl of tenant 1 listed Bo under Ana's only key, making both accounts ambiguous.
    listing_fields = {"tenant_id": 1, "crawl_id": 1, "page_no": 1, "row_no": 1}
    write_input_file(
        shop.data,
        tables.DIRECTORY_LISTING,
        [listing_fields | {"nom": "Bo", "url": "/customer/1/"}],
    )
    product_rows = [
        dict(row_id=row_id, tenant_id=2, nom=nom)
        for row_id, nom in enumerate(["Cy", "Di", None])
    ]
    write_input_file(shop.data, tables.PRODUCT_ROWS, product_rows)
    assert collect_sorted_rows(
        history.account_key_migration(*shop.places), "nom", "status"
    ) == [
        ("Ana", "ambiguous"),
        ("Bo", "ambiguous"),
        ("Cy", "moved"),
        ("Di", "no_key"),
    ]
    migrated_table, quarantine_table = history.MIGRATION_TARGETS[tables.PRODUCT_ROWS]
    assert shop.rows(migrated_table, "row_id", "client_key") == [(0, "1")]
    assert shop.rows(quarantine_table, "row_id", "reason") == [
        (1, "no_key"),
        (2, "no_name"),
    ]
