"""Test that streaming account totals stay correct across replacements, compaction and failures."""

import pytest

from ardoise.plans import ledger_changes
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Store
from ardoise.sources.tables import ACCOUNT_KEY, LEDGER_ROWS
from ardoise.streaming.ledger import stream_account_totals
from tests.support import write_input_file, make_df, money, collect_sorted_rows


def make_sale_row(row_id, nom, amount):
    amounts = {"total": money(amount), "solde": money(amount)}
    return {"row_id": row_id, "tenant_id": 1, "nom": nom, "libelle": "Vente"} | amounts


def replace(store, nom, *rows):
    account_key_df = make_df(
        store.spark, LEDGER_ROWS, [make_sale_row(0, nom, 0)]
    ).select(ACCOUNT_KEY)
    replacement_df = make_df(store.spark, LEDGER_ROWS, list(rows))
    ledger_changes.commit_ledger(
        store, materialize(replacement_df), materialize(account_key_df)
    )


def collect_account_totals(shop):
    columns = ("nom", "row_count", "total_sales", "last_row_id", "balance")
    return collect_sorted_rows(
        stream_account_totals(*shop.places).where("tenant_id = 1"), *columns
    )


def test_totals_are_correct_after_replacement_and_compaction(shop):
    replace(
        Store(*shop.places, 1),
        "Ana",
        make_sale_row(10, "Ana", 2),
        make_sale_row(11, "Ana", 3),
    )
    replace(Store(*shop.places, 1), "Bo")
    assert collect_account_totals(shop) == [("Ana", 2, 5, 11, 3)]

    Store(*shop.places).compact(LEDGER_ROWS)
    write_input_file(
        shop.data,
        LEDGER_ROWS,
        [
            make_sale_row(20, "Ana", 4),
            make_sale_row(21, "Bo", 5),
            make_sale_row(22, "Di", 6),
        ],
    )
    assert collect_account_totals(shop) == [
        ("Ana", 3, 9, 20, 4),
        ("Bo", 1, 5, 21, 5),
        ("Di", 1, 6, 22, 6),
    ]


def test_totals_include_a_change_if_and_only_if_committed(shop, monkeypatch):
    stale_store = Store(*shop.places, 1)
    with monkeypatch.context() as patch:
        # Simulate the job stopping right after its commit.
        patch.setattr(ledger_changes, "release_changes", lambda *args: None)
        replace(Store(*shop.places, 1), "Ana", make_sale_row(10, "Ana", 2))
    with pytest.raises(FileExistsError):
        replace(stale_store, "Bo", make_sale_row(11, "Bo", 9))
    assert collect_account_totals(shop) == [("Ana", 1, 2, 10, 2), ("Bo", 1, 1, 1, 1)]
