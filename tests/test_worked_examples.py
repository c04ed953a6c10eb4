"""Test jobs on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from ardoise.plans import (
    accounts,
    audits,
    directory,
    downloads,
    products,
    publishing,
    refresh,
)
from ardoise.plans import statements as readings
from ardoise.sources import tables
from tests.shop import closing_balance_line, sale_line
from tests.support import (
    HEADER,
    write_input_file,
    money,
    collect_sorted_rows,
    make_word_rows,
)

FIRST_DAY = date(2017, 1, 1)
YESTERDAY = date(2025, 1, 1)


@pytest.fixture
def on(spark, tmp_path):
    """Provide a function that writes an input table from column names and row tuples.

    The function converts floats to monetary amounts and returns the job arguments:
    the Spark session and the data directory.
    """

    def write_table(table, columns, *rows):
        values = (
            [money(v) if isinstance(v, float) else v for v in row] for row in rows
        )
        write_input_file(
            tmp_path,
            table,
            [dict(zip(columns.split(), row, strict=True)) for row in values],
        )
        return spark, str(tmp_path)

    return write_table


def ledger(on, *rows):
    indexed_rows = ((row_id, *row) for row_id, row in enumerate(rows))
    return on(
        tables.LEDGER_ROWS,
        "row_id tenant_id nom date_text libelle total solde",
        *indexed_rows,
    )


def write_refresh_requests(data_dir, *requests):
    defaults = {"tenant_id": 1, "requested_at": datetime(2025, 1, 2, 23)}
    indexed_requests = (
        dict(request_id=i, choice=request[0], args=request[1])
        for i, request in enumerate(requests)
    )
    rows = [defaults | request for request in indexed_requests]
    write_input_file(data_dir, tables.REFRESH_REQUESTS, rows)


def make_listing_page(
    fetch_id, tenant_id, crawl_id, page_no, nom="New", last=True, **overrides
):
    row = f"<tr><th>{nom}</th>{'<td></td>' * 4}</tr>"
    return {
        "fetch_id": fetch_id,
        "tenant_id": tenant_id,
        "crawl_id": crawl_id,
        "page_no": page_no,
        "fetched_at": datetime(2025, 1, 1),
        "url": "/customers",
        "html": f'<table class="customers"><tbody>{row}</tbody></table>'
        f'<span class="page-no">{page_no}</span><button class="next{" disabled" * last}"></button>',
        "row_urls": ["/customer/1/"],
    } | overrides


def test_request_dispatch_reports_first_validation_error(spark, tmp_path):
    write_refresh_requests(
        tmp_path,
        ("4", None),
        ("4", ["Ana ", "2017-01-01", "2025-01-02"]),
        ("4", ["", "2024-02-29", "2024-02-29"]),
        ("1", ["no", "day"]),
        ("4 ", ["one"]),
        (None, []),
        ("4", ["2016-12-31", "2023-02-29"]),
        ("4", ["2016-12-31", "2016-01-01"]),
        ("4", ["2030-01-02", "2030-01-01"]),
        ("4", ["2024-01-01", "2025-01-03"]),
    )
    null_args = (None, None, None)
    assert [
        row[2:]
        for row in collect_sorted_rows(downloads.request_dispatch(spark, str(tmp_path)))
    ] == [
        ("statements", "ok", None, FIRST_DAY, YESTERDAY),
        ("statements", "ok", "Ana ", FIRST_DAY, date(2025, 1, 2)),
        ("statements", "ok", None, date(2024, 2, 29), date(2024, 2, 29)),
        ("directory", "ok", *null_args),
        (None, "bad_arguments", *null_args),
        (None, "bad_choice", *null_args),
        ("statements", "bad_date", *null_args),
        ("statements", "start_too_early", *null_args),
        ("statements", "start_after_end", *null_args),
        ("statements", "end_in_future", *null_args),
    ]


def test_customer_ledger_returns_valid_dates_within_period_in_stored_order(
    on, tmp_path
):
    period = ["2023-12-31", "2024-03-01"]
    write_refresh_requests(tmp_path, ("4", ["Ana", *period]), ("4", ["ana", *period]))
    job_args = ledger(
        on,
        (1, "Ana", "2024-03-01", "last day", -1207.5, 0.0),
        (1, "Ana", "2024-02-30", "no day", 1.0, 1.0),
        (1, "Ana", "2024-03-02", "too late", 1.0, 1.0),
        (2, "Ana", "2024-01-01", "elsewhere", 1.0, 1.0),
        (1, "Ana", "2023-12-31", "first day", 0.5, -3.0),
    )
    assert collect_sorted_rows(accounts.customer_ledger(*job_args)) == [
        (0, 1, 1, "Ana", "2024-03-01", None, "last day", "-1207.50", "0.00"),
        (0, 2, 1, "Ana", "2023-12-31", None, "first day", "0.50", "-3.00"),
    ]


def test_reconciles_stored_closing_balances_and_finds_orphan_accounts(on):
    ledger_balances = {"A": 10.0, "B": -10.0, "C": 10.0, "D": 4.0}
    last_rows = ((1, nom, "", "", 0.0, solde) for nom, solde in ledger_balances.items())
    job_args = ledger(on, (1, "A", "", "", 0.0, 99.0), *last_rows)
    closing_balances = {"A": 10.01, "B": 9.99, "C": 10.02, "E": 5.0}
    on(
        tables.CLOSING_BALANCES,
        "tenant_id nom solde",
        *((1, *item) for item in closing_balances.items()),
    )
    assert collect_sorted_rows(
        audits.stored_closing_reconcile(*job_args), "nom", "difference", "status"
    ) == [
        ("A", money(-0.01), "balanced"),
        ("B", money(-19.99), "sign_lost"),
        ("C", money(-0.02), "unbalanced"),
        ("D", None, "no_closing"),
        ("E", None, "no_ledger"),
    ]

    on(
        tables.CUSTOMER_KEYS,
        "tenant_id nom",
        (1, "a"),
        (2, "A"),
        (1, "B"),
        (1, "C"),
        (1, "D"),
    )
    on(
        tables.PRODUCT_ROWS,
        "row_id tenant_id nom",
        (1, 1, "F"),
        (2, 1, "F"),
        (3, 1, None),
    )
    assert collect_sorted_rows(audits.orphan_accounts(*job_args)) == [
        (1, "A", 2, 0, 10, money(10.01)),
        (1, "E", 0, 0, None, 5),
        (1, "F", 0, 2, None, None),
    ]


def test_ledger_reports_handle_overlapping_label_categories(on):
    job_args = ledger(
        on,
        (1, "A", "2023-01-31", "Vente 12", 30.0, 0.0),
        (1, "A", "2023-01-31", " Avoir\xa0 vente 7", -7.0, 0.0),
        (1, "A", "2024-12-01", "VENTE 3", 323.0, 0.0),
        (1, "A", "2024-13-01", "Paiement retour vente", -5.0, 0.0),
        (2, "A", "2022-12-31", "vente 004", 2.0, 0.0),
        (2, "A", "2022-12-31", "Facture", 1.0, 0.0),
    )
    assert collect_sorted_rows(audits.label_catalog(*job_args)) == [
        ("avoir vente #", 1, 1, -7, 2),
        ("facture", 1, 1, 1, 0),
        ("paiement retour vente", 1, 1, -5, 2),
        ("vente #", 3, 2, 355, 1),
    ]
    assert collect_sorted_rows(
        accounts.movement_rollup(*job_args).where("tenant_id IS DISTINCT FROM 2")
    ) == [
        ("all", None, "all", 6, 348, -5, -7, -5),
        ("month", 1, "2023-01", 2, 23, 0, -7, 0),
        ("month", 1, "2024-12", 1, 323, 0, 0, 0),
        ("tenant", 1, "all", 4, 346, -5, -7, -5),
        ("year", 1, "2023", 2, 23, 0, -7, 0),
        ("year", 1, "2024", 1, 323, 0, 0, 0),
    ]
    # Least-squares slope: the two months with sales are 11.5 either side of the mean month
    # index, and the sum of squared deviations over all 24 months is 1150.
    slope = (323 - 23) * 11.5 / 1150
    assert [
        row[1:] for row in collect_sorted_rows(accounts.sales_trend(*job_args))
    ] == [
        (
            346,
            *map(
                pytest.approx, (slope, 346 / 24 - 11.5 * slope, 346 / 24 + 12.5 * slope)
            ),
        ),
        (0, 0, 0, 0),
    ]

    product_lines = [
        ("2023-01-31", 15.0),
        ("2023-01-31", 15.01),
        ("2024-13-01", None),
        (None, 9.0),
    ]
    product_rows = (
        (row_id, 1, "A", *line) for row_id, line in enumerate(product_lines)
    )
    on(tables.PRODUCT_ROWS, "row_id tenant_id nom date_text total", *product_rows)
    assert [
        row[2:]
        for row in collect_sorted_rows(products.product_ledger_reconcile(*job_args))
    ] == [
        ("2023-01-31", money(30.01), 30, money(0.01), "balanced"),
        ("2024-12-01", 0, 323, -323, "no_products"),
        ("2024-13-01", 0, 0, 0, "no_sales"),
    ]


def test_tenant_slugs_collide_when_logins_differ_only_by_dot_or_underscore(on):
    logins = enumerate(["a.b@c.test", "a_b@c.test", "A.b@c.test"])
    job_args = on(tables.PHARMACIES, "tenant_id login_email", *logins)
    assert collect_sorted_rows(publishing.tenant_slug(*job_args)) == [
        (0, "a_b_at_c_test", "pharmacie_a_b_at_c_test.db", 2, True),
        (1, "a_b_at_c_test", "pharmacie_a_b_at_c_test.db", 2, True),
        (2, "A_b_at_c_test", "pharmacie_A_b_at_c_test.db", 1, False),
    ]


def test_reports_page_gaps_changes_contacts_homonyms_and_insurer_exposure_across_crawls(
    on,
):
    job_args = on(
        tables.DIRECTORY_LISTING,
        "tenant_id crawl_id page_no row_no url nom email telephone organisme immatriculation",
        (1, 1, 1, 1, "/customer/9/", "Anna", "old@x.test", "0102030405", "Old", "A1"),
        (1, 1, 1, 2, "/customer/7/", "Bo", None, "0000000000", None, None),
        (1, 4, 3, 1, "/customer/9/", " Ana\xa0", "-", "123 45 67", " ", "z-000"),
        (
            1,
            4,
            7,
            1,
            "/customer/10/",
            "Ana",
            " A@X.test",
            "+99 00 00 01",
            "Caisse  É",
            "z-é1",
        ),
    )
    assert collect_sorted_rows(directory.page_gaps(*job_args)) == [
        (1, 4, 1, 2, 2),
        (1, 4, 4, 6, 3),
    ]
    assert collect_sorted_rows(directory.directory_changes(*job_args)) == [
        (1, 4, "10", 1, "added", None, "Ana"),
        (1, 4, "7", 1, "removed", "Bo", None),
        (1, 4, "9", 1, "renamed", "Anna", "Ana"),
    ]
    assert collect_sorted_rows(directory.customer_contacts(*job_args)) == [
        (1, "10", "Ana", "a@x.test", "99000001", "caisse é", "Z1"),
        (1, "7", "Bo", None, None, None, None),
        (1, "9", "Ana", None, None, None, None),
    ]

    on(
        tables.CUSTOMER_KEYS,
        "tenant_id nom client_key",
        (1, "Ana", "10"),
        (1, "Bo", "7"),
    )
    balances = [("Ana", -1.0), ("Ana", 8.0), ("Bo", -3.0), ("Cy", 2.0), ("Di", 0.0)]
    ledger(on, *((1, nom, "", "", 0.0, solde) for nom, solde in balances))
    assert collect_sorted_rows(directory.homonym_customers(*job_args)) == [
        (1, "Ana", 2, "10,9", "10", 8)
    ]
    assert collect_sorted_rows(accounts.insurer_exposure(*job_args)) == [
        (1, "UNKNOWN", 3, 1, 2, -3),
        (1, "caisse é", 1, 1, 8, 0),
    ]


def test_bootstraps_empty_directory_only_from_complete_crawl(shop):
    write_input_file(
        shop.data, tables.PHARMACIES, [{"tenant_id": tenant} for tenant in (1, 3, 4)]
    )
    fetches = [
        make_listing_page(1, 1, 1, 1),
        *[make_listing_page(2, 3, 1, 1)] * 2,
        make_listing_page(3, 3, 1, 1, url="/login"),
        make_listing_page(4, 3, 2, 1, "Unfinished", last=False),
        make_listing_page(5, 4, 1, 2),
        make_listing_page(6, 4, 2, 1, html=None),
    ]
    write_input_file(shop.data, tables.LISTING_PAGES, fetches)
    assert collect_sorted_rows(directory.crawl_audit(*shop.places)) == [
        (1, 1, 1, 0, 1, 1, True),
        (3, 1, 2, 1, 1, 1, True),
        (3, 2, 1, 0, 1, 1, False),
        (4, 1, 1, 0, 1, 2, False),
        (4, 2, 1, 1, 0, None, False),
    ]
    assert collect_sorted_rows(directory.directory_bootstrap(*shop.places)) == [
        (1, "Ana", "1", "stored", True),
        (1, "Bo", "2", "stored", True),
        (3, "New", "1", "crawled", False),
    ]


def test_requests_produce_worklist_run_report_and_ledger_postings(shop):
    write_refresh_requests(
        shop.data, ("4", ["Bo", "2024-01-01", "2024-12-31"]), ("4", []), ("5", [])
    )
    write_input_file(shop.data, tables.LISTING_PAGES, [make_listing_page(1, 1, 1, 1)])
    shop.add_customer("Di", None)
    shop.download(1, "1", 1, sale_line(1), sale_line(1), closing_balance_line(2))
    shop.download(
        2, "1", 2, sale_line(5), "2025-01-01 - Vente", closing_balance_line(9)
    )
    for _ in range(2):
        shop.log(3, "2", 3, size_bytes=999)
    shop.log(4, "8", 1)
    shop.download(5, "2", 9, sale_line(7), request_id=2)

    assert collect_sorted_rows(
        downloads.statement_worklist(*shop.places).drop("tenant_id", "client_key")
    ) == [
        (0, "Bo", date(2024, 1, 1), date(2024, 12, 31), 0, "pending"),
        (1, "Ana", FIRST_DAY, YESTERDAY, 2, "done"),
        (1, "Bo", FIRST_DAY, YESTERDAY, 1, "failed"),
        (1, "Di", FIRST_DAY, YESTERDAY, 0, "no_key"),
    ]
    assert collect_sorted_rows(downloads.run_report(*shop.places)) == [
        (1, 1, 4, 3, 2, 1, 1, 1, 1, 1, datetime(2025, 1, 3)),
        (1, 2, 1, 1, 1, 0, 1, 0, 0, 0, datetime(2025, 1, 9)),
    ]
    # No directory refresh was requested, and Bo's statement belongs to a rejected request.
    report_df = refresh.requested_refresh(*shop.places)
    assert collect_sorted_rows(
        report_df, "request_id", "status", "customers", "delivered", "posted"
    ) == [
        (0, "ok", 1, 0, 0),
        (1, "ok", 3, 1, 1),
        (2, "bad_choice", 0, 0, 0),
    ]
    assert shop.balances()[0] == [("Ana", 5), ("Bo", 1), ("Cy", 1)]


def test_restart_reprocesses_only_accounts_with_newer_statements(shop):
    early = {"landed_at": datetime(2025, 2, 28)}
    late = {"landed_at": datetime(2025, 3, 1)}
    shop.download(1, "1", 5, sale_line(5), **early)
    shop.download(2, "1", 4, sale_line(4), **late)
    shop.download(3, "2", 1, sale_line(1), **early)
    shop.download(4, "2", 2, sale_line(2), sale_line(3), **late)
    shop.download(5, "1", 1, tenant_id=2, **late)
    assert collect_sorted_rows(refresh.statement_refresh_restart(*shop.places)) == [
        (1, "Ana", 1, 1, "skipped", 1, 5),
        (1, "Bo", 3, 4, "replaced", 2, 5),
        (2, "Cy", None, 5, "loaded", 0, None),
    ]


def test_diagnoses_parsing_errors_from_printed_balances(spark, tmp_path):
    movements = [
        "2024-01-01 Paiement 10,00 -10,00",
        "2024-01-01 Paiement 10,00 -10,00",
        "2024-01-01 Avoir 10,00 -20,00",
        "2024-01-02 Vente 5,00 -20,00",
        "2024-01-02 Remise -5,00 -25,00",
        "2024-01-02 Vente 1 025,00 1 000,00",
        "2024-01-02 Vente 1,00 1 003,00",
    ]
    pages = [
        [HEADER, *movements, "Solde final : 1 003,00"],
        [HEADER, "2024-01-01 Avoir 4,00 -4,00", "Solde final : -4,00"],
        [sale_line(4), closing_balance_line(4)],
        [HEADER, "2024-01-01 Vente 4", closing_balance_line(4)],
        [HEADER, closing_balance_line(4)],
    ]
    words = [word for i, page in enumerate(pages) for word in make_word_rows(i, page)]
    write_input_file(tmp_path, tables.STATEMENT_WORDS, words)
    assert collect_sorted_rows(
        readings.printed_balance_breaks(spark, str(tmp_path))
    ) == [
        (0, 2, -10, 0, -10, "wrongly_suppressed"),
        (0, 5, 5, 5, 0, "not_applied"),
        (0, 6, 5, 5, -5, "wrong_sign"),
        (0, 7, 25, 25, 1025, "lost_thousands"),
        (0, 8, 1, 1, 3, "other"),
    ]
    assert collect_sorted_rows(readings.mismatch_causes(spark, str(tmp_path))) == [
        (0, 26 - 1003, 0, 5, 2, "wrongly_suppressed"),
        (1, -8, 0, 0, None, "closing_sign_lost"),
        (2, -4, 0, 0, None, "no_section"),
        (3, -4, 1, 0, None, "rejected_lines"),
        (4, -4, 0, 0, None, "unexplained"),
    ]
    unmatched_df = readings.offset_overreach(spark, str(tmp_path))
    assert collect_sorted_rows(unmatched_df) == [(0, 3, "2024-01-01", 10, 2, 1)]
