"""Tests that check reports against hand-calculated values. All data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ardoise.functions import markup
from ardoise.plans import accounts, directory, downloads
from ardoise.sources import tables
from tests.support import write_input_file, money, collect_sorted_rows

# Ana's opening balance is 10. Her second payment is suppressed, and one sale has an invalid date.
LEDGER = [
    ("Ana", "2024-10-02", "Vente 1", 100, 110),
    ("Ana", "2024-10-12", "Paiement vente 1", -30, 80),
    ("Bo", "2024-12-01", "Paiement vente 1", -50, -50),
    ("Ana", "2024-12-01", "Vente 2", 40, 120),
    ("Ana", "2024-12-05", "Retour vente 2", -40, 80),
    ("Ana", "2024-12-05", "Paiement vente 2", -40, 80),
    ("Ana", "2024-02-30", "Vente 3", 7, 87),
    ("Bo", "2024-12-05", "Vente 1", 20, -30),
]


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("books")
    rows = [
        dict(row_id=i << 40, tenant_id=1, nom=nom, date_text=date_text, libelle=label)
        | dict(total=money(total), solde=money(solde))
        for i, (nom, date_text, label, total, solde) in enumerate(LEDGER)
    ]
    write_input_file(data_dir, tables.LEDGER_ROWS, rows)
    return spark, str(data_dir)


def test_aging_applies_credits_to_opening_balance_then_oldest_sale(books):
    # Credits of 70 clear the opening balance and 60 of the first sale (90 days old at year end).
    assert collect_sorted_rows(accounts.receivables_aging(*books)) == [
        (1, "Ana", 87, 40, 0, 40, 0, 7)
    ]


def test_allocation_splits_charges_and_credits(books):
    assert collect_sorted_rows(accounts.payment_allocation(*books)) == [
        (1, "Ana", 0, 2, 10, None),
        (1, "Ana", 1, 2, 20, 10),
        (1, "Ana", 1, 4, 40, 64),
        (1, "Bo", 2, 1, 20, -4),
    ]


def test_sales_are_settled_by_document_number(books):
    assert collect_sorted_rows(accounts.sale_settlement(*books)) == [
        (1, "Ana", "1", 100, 30, 70, date(2024, 10, 2), date(2024, 10, 12), "open"),
        (1, "Ana", "2", 40, 40, 0, date(2024, 12, 1), date(2024, 12, 5), "settled"),
        (1, "Ana", "3", 7, 0, 7, None, None, "open"),
        (1, "Bo", "1", 20, 50, -30, date(2024, 12, 5), date(2024, 12, 1), "overpaid"),
    ]


def test_balances_are_forward_filled_for_months_without_transactions(books):
    assert collect_sorted_rows(accounts.month_end_balances(*books)) == [
        (1, "Ana", date(2024, 10, 31), 80, 70, 2),
        (1, "Ana", date(2024, 11, 30), 80, 0, 0),
        (1, "Ana", date(2024, 12, 31), 80, 0, 3),
        (1, "Bo", date(2024, 12, 31), -30, -30, 2),
    ]


def test_receivables_and_prepayments_are_summed_separately(books):
    assert collect_sorted_rows(accounts.daily_receivables(*books)) == [
        (1, date(2024, 10, 2), 110, 0, 1),
        (1, date(2024, 10, 12), 80, 0, 1),
        (1, date(2024, 12, 1), 120, -50, 1),
        (1, date(2024, 12, 5), 80, -30, 1),
    ]


def test_reverting_to_previous_name_starts_new_version(spark, tmp_path):
    def january(day):
        return datetime(2025, 1, day)

    base_row = {"tenant_id": 1, "page_no": 1, "row_no": 1, "url": "/customer/8/"}
    names_by_day = {1: "Ana", 3: "Ana", 4: "Anna", 6: "Ana"}
    rows = [
        base_row | {"crawl_id": day, "seen_at": january(day), "nom": nom}
        for day, nom in names_by_day.items()
    ]
    write_input_file(tmp_path, tables.DIRECTORY_LISTING, rows + rows[:1])
    assert collect_sorted_rows(directory.directory_history(spark, str(tmp_path))) == [
        (1, "8", 1, "Ana", None, january(1), january(4), 2),
        (1, "8", 2, "Anna", None, january(4), january(6), 1),
        (1, "8", 3, "Ana", None, january(6), None, 1),
    ]


def test_nested_and_adjacent_periods_merge_into_one_interval(spark, tmp_path):
    def january(day):
        return date(2024, 1, day)

    valid_download = {
        "tenant_id": 1,
        "client_key": "8",
        "http_status": 200,
        "size_bytes": 1000,
    }
    periods = [(1, 10), (2, 3), (11, 12), (14, 14), (20, 13)]
    rows = [
        valid_download
        | {"statement_id": i, "start_date": january(start), "end_date": january(end)}
        for i, (start, end) in enumerate(periods)
    ]
    write_input_file(tmp_path, tables.STATEMENT_FILES, rows + rows[:1])
    assert collect_sorted_rows(downloads.statement_coverage(spark, str(tmp_path))) == [
        (1, "8", january(1), january(12), 3, None),
        (1, "8", january(14), january(14), 1, 1),
    ]


def test_approx_quantiles_return_input_amounts_without_precision_loss(spark, tmp_path):
    amounts = [
        money(text) for text in ("0.07", "1234567890123456.78", "9999999999999999.99")
    ]
    rows = [
        {"tenant_id": i, "libelle": "", "total": -total}
        for i, total in enumerate(amounts)
    ]
    write_input_file(tmp_path, tables.LEDGER_ROWS, rows)
    quantiles_df = accounts.approx_amount_quantiles(spark, str(tmp_path))
    assert collect_sorted_rows(quantiles_df, "p50", "p90", "p99") == [
        (amount,) * 3 for amount in amounts
    ]


def test_angle_bracket_in_attribute_does_not_close_tag(spark):
    html = F.lit(
        """<table title='class="customers" >'><th>decoy</th></table>"""
        """<table title="a > b"\n class = 'x customers'>"""
        """<th title="a > b">Ana <i data-x='>' hidden>d'Or</i></th></table>"""
    )
    name_cell = markup.extract_first_element(
        markup.extract_first_element(html, "table", "customers"), "th"
    )
    assert (
        spark.range(1).select(markup.extract_visible_text(name_cell)).first()[0]
        == "Ana d'Or"
    )
