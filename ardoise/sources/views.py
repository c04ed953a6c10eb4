"""Temporary views that expose the four pharmacy tables to Spark SQL under fixed names.

Each view is pinned to one commit, so queries never see a partial refresh. The session config
records which store backs the views, and every job that changes that store refreshes them.
"""

import json
from threading import Lock
from typing import NamedTuple

from ardoise.sources.pharmacies import Pharmacies
from ardoise.sources.store import Store
from ardoise.sources.tables import (
    CLOSING_BALANCES,
    CUSTOMER_KEYS,
    LEDGER_ROWS,
    PRODUCT_ROWS,
    Table,
)

_REGISTERED_STORE_CONF = "spark.ardoise.shownStore"
_lock = Lock()


class View(NamedTuple):
    """A table and its user-facing columns. ``SYSTEM_COLUMNS`` are appended after them."""

    table: Table
    columns: str


# These identify a row's pharmacy and its order within the account.
SYSTEM_COLUMNS = ("tenant_id", "row_id")

VIEWS = {
    "client_keys": View(CUSTOMER_KEYS, "nom, client_key"),
    "simple_transactions": View(
        LEDGER_ROWS, "nom, date_text AS date, reference, libelle, total, solde"
    ),
    "solde_final": View(CLOSING_BALANCES, "nom, solde"),
    "detailed_transactions": View(
        PRODUCT_ROWS,
        "nom, date_text AS date, reference, produit, quantite, prix_unitaire, remise,"
        " prix_unitaire_remise, total, solde",
    ),
}


def register_views(store: Store) -> None:
    """Register ``VIEWS`` over the store's pharmacies for ``spark.table`` and ``spark.sql``.

    A table that does not exist yet is registered as an empty view.
    """
    for name, (table, columns) in VIEWS.items():
        system_columns = (
            column for column in SYSTEM_COLUMNS if column in table.columns
        )
        store.read(table).selectExpr(
            *columns.split(", "), *system_columns
        ).createOrReplaceTempView(name)
    store.spark.conf.set(
        _REGISTERED_STORE_CONF, json.dumps([store.root, *store.pharmacies])
    )


def refresh_views(store: Store) -> None:
    """Refresh the session's views to the latest commit if they are backed by this store."""
    if registered_store := store.spark.conf.get(_REGISTERED_STORE_CONF, None):
        root, ids, modulus = json.loads(registered_store)
        if root == store.root:
            # When two jobs finish concurrently, the earlier one must not register a stale commit.
            with _lock:
                pharmacies = Pharmacies(tuple(ids), modulus)
                register_views(Store(store.spark, store.data_dir, root, pharmacies))
