"""Tests for the store's state after single and repeated refresh runs. All data is synthetic."""

from datetime import date, datetime

import pytest

from ardoise.plans import accounts, audits, directory, downloads, products, refresh
from ardoise.plans.posting import StatementPosting
from ardoise.plans.statements import (
    BALANCE_WARNINGS,
    REJECTED_LINES,
    statement_reconcile,
)
from ardoise.sources import tables
from ardoise.sources.store import Store, Upsert
from tests.shop import closing_balance_line, sale_line
from tests.support import (
    assert_matches_sql_definition,
    write_input_file,
    make_df,
    collect_sorted_rows,
)


def test_refresh_quarantines_bad_input_reports_outcomes_and_is_idempotent(shop):
    shop.download(
        1, "1", 1, sale_line(5), "2025-01-01 - Vente 4,00", closing_balance_line(9)
    )
    shop.download(2, "2", 1, size_bytes=999)
    shop.download(3, "1", 1, tenant_id=2)
    for _ in range(2):
        refresh.statement_refresh(*shop.places)
        assert shop.balances() == (
            [("Ana", 5), ("Bo", 1)],
            [("Ana", 9), ("Bo", 1), ("Cy", 1)],
        )
        assert shop.rows(REJECTED_LINES, "line_no", "reason") == [(3, "no_match")]
        assert shop.rows(BALANCE_WARNINGS, "statement_id", "difference") == [(1, -4)]
        quarantined = shop.rows(downloads.UNUSABLE_DOWNLOADS, "statement_id", "reason")
        assert quarantined == [(2, "too_small")]
        assert shop.rows(refresh.CUSTOMER_OUTCOMES, "nom", "outcome") == [
            ("Ana", "processed"),
            ("Bo", "failed"),
            ("Cy", "processed"),
        ]

    store = Store(*shop.places)
    next_posting = StatementPosting(
        store, store.read(tables.CUSTOMER_KEYS), store.read(tables.STATEMENT_FILES)
    )
    assert next_posting.outstanding.isEmpty()
    summary_df = accounts.account_summary(*shop.places, nom="Ana")
    assert collect_sorted_rows(summary_df, "nom", "total_sales", "closing_printed") == [
        ("Ana", 5, 9)
    ]


def test_late_arriving_older_statement_can_update_only_closing_balance(shop):
    shop.download(1, "1", 9, sale_line(5))
    shop.download(2, "1", 9, sale_line(7), closing_balance_line(7), tenant_id=2)
    refresh.statement_refresh(*shop.places, tenant_id=1)
    shop.download(3, "1", 2, sale_line(3), closing_balance_line(3))
    refresh.statement_refresh(*shop.places, tenant_id=1)
    other_balances = [("Bo", 1), ("Cy", 1)]
    assert shop.balances() == (
        [("Ana", 5), *other_balances],
        [("Ana", 3), *other_balances],
    )


def test_name_remapped_to_another_key_uses_statement_of_new_key(shop, spark):
    shop.download(1, "1", 9, sale_line(5), closing_balance_line(5))
    shop.download(2, "3", 2, sale_line(3), closing_balance_line(3))
    refresh.statement_refresh(*shop.places)
    remapped_df = make_df(
        spark, tables.CUSTOMER_KEYS, [{"tenant_id": 1, "nom": "Ana", "client_key": "3"}]
    )
    Store(*shop.places).commit(Upsert(tables.CUSTOMER_KEYS, remapped_df))
    refresh.statement_refresh(*shop.places)
    assert [balances[0] for balances in shop.balances()] == [("Ana", 3), ("Ana", 3)]


def test_name_added_to_existing_key_gets_already_posted_statement(shop, spark):
    shop.download(1, "1", 9, sale_line(5), closing_balance_line(5))
    refresh.statement_refresh(*shop.places)
    added_df = make_df(
        spark, tables.CUSTOMER_KEYS, [{"tenant_id": 1, "nom": "Ann", "client_key": "1"}]
    )
    Store(*shop.places).commit(Upsert(tables.CUSTOMER_KEYS, added_df))
    refresh.statement_refresh(*shop.places)
    assert [balances[:2] for balances in shop.balances()] == [
        [("Ana", 5), ("Ann", 5)]
    ] * 2


def test_named_refresh_updates_only_requested_account(shop):
    requests = [("Ana", "2024-01-01"), ("Ana", "2023-01-01"), ("Bo", "2024-01-01")]
    for i, (nom, start) in enumerate(requests, 1):
        shop.request(i, nom, start)
        client_key = "1" if nom == "Ana" else "2"
        shop.download(i, client_key, i, sale_line(4 + i), request_id=i)

    with pytest.raises(ValueError, match="after its end"):
        refresh.named_customer_refresh(
            *shop.places, start=date(2025, 1, 1), end=date(2024, 1, 1)
        )
    report_df = refresh.named_customer_refresh(
        *shop.places,
        tenant_id=1,
        nom="Ana",
        start=date(2024, 1, 1),
        end=date(2025, 1, 1),
    )
    assert collect_sorted_rows(report_df, "nom", "statement_id") == [("Ana", 1)]
    assert shop.balances()[0] == [("Ana", 5), ("Bo", 1), ("Cy", 1)]


def test_jobs_persist_warnings_failures_and_file_manifest(shop):
    shop.download(1, "1", 1, sale_line(5), closing_balance_line(9))
    for attempt in range(2, 6):
        shop.download(attempt, "2", attempt, http_status=None if attempt == 5 else 500)
    for name, size in {"1/1_86400000.pdf": 1000, "2/copy of 2_0.pdf": 999}.items():
        path = shop.data / "downloads" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(bytes(size))
    for job in (statement_reconcile, downloads.retry_outcomes, downloads.file_manifest):
        job(*shop.places)
    assert shop.rows(BALANCE_WARNINGS, "statement_id") == [(1,)]
    assert shop.rows(downloads.FINAL_FAILURES, "client_key", "last_error") == [
        ("2", "no_response")
    ]
    assert len(shop.rows(downloads.UNUSABLE_DOWNLOADS)) == 4
    assert shop.rows(
        downloads.LANDED_FILES, "file_name", "status", "path_key", "started_at"
    ) == [
        ("1_86400000.pdf", "usable", "1", datetime(1970, 1, 2)),
        ("copy of 2_0.pdf", "too_small", None, None),
    ]


def test_missing_ledger_table_is_logged(spark, tmp_path, caplog):
    assert accounts.account_summary(spark, str(tmp_path)).isEmpty()
    assert "no table ledger_rows" in caplog.text


def test_full_refresh_creates_missing_tables(spark, hostile_dir, tmp_path):
    for table in (tables.LISTING_PAGES, tables.STATEMENT_FILES, tables.STATEMENT_WORDS):
        (tmp_path / f"{table.name}.parquet").symlink_to(
            hostile_dir / f"{table.name}.parquet"
        )
    job_args = (spark, str(tmp_path), str(tmp_path / "store"))
    assert not refresh.full_refresh(*job_args).where("row_count > 0").isEmpty()


def test_only_complete_crawl_replaces_directory_and_skipped_rows_are_reported(shop):
    def write_crawl(tenant_id, crawl_id, *customers, button_class="next disabled"):
        rows_html = "".join(
            f"<tr><th>{nom}</th>{'<td></td>' * n}</tr>" for nom, _, n in customers
        )
        listing_page = {
            "fetch_id": crawl_id,
            "tenant_id": tenant_id,
            "crawl_id": crawl_id,
            "page_no": 1,
            "fetched_at": datetime(2025, 1, 1),
            "url": "/customers",
            "html": f"<TABLE id=t class='wide customers'><tbody>{rows_html}</tbody></TABLE>"
            f'<span class="page-no"><b>1</b></span><button class="{button_class}"></button>',
            "row_urls": [f"/customer/{key}/" for _, key, _ in customers],
        }
        write_input_file(shop.data, tables.LISTING_PAGES, [listing_page])

    write_crawl(
        1,
        1,
        ("A", 5, 4),
        ("B", 5, 4),
        ("C", "", 4),
        ("A", 6, 5),
        ("D", 7, 3),
        ("E", 8, 4),
    )
    write_crawl(1, 2, ("F", 9, 4), button_class="next")
    write_crawl(2, 3)
    directory.directory_refresh(*shop.places, tenant_id=1)
    assert shop.rows(tables.CUSTOMER_KEYS) == [(1, "A", "6", 1), (2, "Cy", "1", None)]
    assert shop.rows(directory.SKIPPED_ROWS, "row_no", "verdict") == [
        (1, "replaced"),
        (2, "repeated_key"),
        (3, "no_key"),
        (5, "unreadable"),
        (6, "unreadable"),
    ]
    assert collect_sorted_rows(directory.directory_refresh(*shop.places)) == [
        (1, "A", "6", 1)
    ]


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (directory.directory_refresh, [tables.CUSTOMER_KEYS]),
        (directory.directory_upsert, [tables.CUSTOMER_KEYS]),
        (refresh.closing_upsert, [tables.CLOSING_BALANCES]),
        (products.product_append, [tables.PRODUCT_ROWS, tables.CLOSING_BALANCES]),
        (products.product_replace, [tables.PRODUCT_ROWS]),
    ],
)
def test_job_updates_tables_and_is_idempotent(
    spark, hostile_dir, tmp_path, job, written
):
    def snapshot_tables():
        return [
            collect_sorted_rows(Store(spark, hostile_dir, tmp_path).read(table))
            for table in written
        ]

    snapshots = [snapshot_tables()]
    for _ in range(2):
        job(spark, str(hostile_dir), str(tmp_path))
        snapshots.append(snapshot_tables())
    assert all(before != after for before, after in zip(*snapshots[:2], strict=True))
    assert snapshots[1] == snapshots[2]


def test_second_full_refresh_returns_same_metrics(spark, hostile_dir, tmp_path):
    for _ in range(2):
        metrics_df = refresh.full_refresh(spark, str(hostile_dir), str(tmp_path))
    assert_matches_sql_definition(metrics_df, "full_refresh", hostile_dir)


def test_rebalance_finds_no_changes_after_being_applied(spark, hostile_dir, tmp_path):
    job_args = (spark, str(hostile_dir), str(tmp_path))
    assert not audits.ledger_rebalance(*job_args, adopt=True).where("changed").isEmpty()
    assert audits.ledger_rebalance(*job_args).where("changed").isEmpty()
