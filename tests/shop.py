"""A small accounting dataset for job tests. All customers are fictional."""

from datetime import datetime

from ardoise.plans import publishing
from ardoise.sources import tables
from ardoise.sources.store import Store
from tests.support import (
    HEADER,
    write_input_file,
    money,
    collect_sorted_rows,
    make_word_rows,
)


class Shop:
    """Test data for two pharmacies and three customers owing 1.00 each, with helpers to add downloads."""

    def __init__(self, spark, base_dir):
        self.data = base_dir / "data"
        self.store = base_dir / "store"
        self.places = (spark, str(self.data), str(self.store))
        customers = [(1, "Ana", "1"), (1, "Bo", "2"), (2, "Cy", "1")]
        entries = [
            {"tenant_id": tenant_id, "nom": nom, "client_key": key, "row_id": row_id}
            for row_id, (tenant_id, nom, key) in enumerate(customers)
        ]
        debt = {
            "date_text": "2020-01-01",
            "libelle": "Vente",
            "total": money(1),
            "solde": money(1),
        }
        for table in (
            tables.CUSTOMER_KEYS,
            tables.LEDGER_ROWS,
            tables.CLOSING_BALANCES,
        ):
            write_input_file(self.data, table, [entry | debt for entry in entries])

    def add_customer(self, nom, key):
        write_input_file(
            self.data,
            tables.CUSTOMER_KEYS,
            [{"tenant_id": 1, "nom": nom, "client_key": key}],
        )

    def register(self):
        logins = [
            {"tenant_id": tenant_id, "login_email": "a@example.org"}
            for tenant_id in (1, 2)
        ]
        write_input_file(self.data, tables.PHARMACIES, logins)

    def publish(self):
        self.register()
        publishing.store_publish(*self.places)

    def download(self, statement_id, key, day, *lines, **overrides):
        self.log(statement_id, key, day, **overrides)
        write_input_file(
            self.data,
            tables.STATEMENT_WORDS,
            make_word_rows(statement_id, [HEADER, *lines]),
        )

    def log(self, statement_id, key, day, tenant_id=1, **overrides):
        attempt = {
            "statement_id": statement_id,
            "tenant_id": tenant_id,
            "request_id": 1,
            "client_key": key,
            "http_status": 200,
            "size_bytes": 2000,
            "fetched_at": datetime(2025, 1, day),
        }
        write_input_file(self.data, tables.STATEMENT_FILES, [attempt | overrides])

    def batch(self, batch_id, day, *products, solde_final=None, nom="Ana", tenant_id=1):
        batch_row = {
            "batch_id": batch_id,
            "tenant_id": tenant_id,
            "nom": nom,
            "made_at": datetime(2025, 1, day),
            "solde_final": solde_final and money(solde_final),
            "entries": [name and {"produit": name} for name in products],
        }
        write_input_file(self.data, tables.PRODUCT_BATCHES, [batch_row])

    def request(self, request_id, nom, start="2024-01-01"):
        defaults = {"tenant_id": 1, "requested_at": datetime(2025, 1, 2), "choice": "4"}
        request_fields = {"request_id": request_id, "args": [nom, start, "2025-01-01"]}
        write_input_file(
            self.data, tables.REFRESH_REQUESTS, [defaults | request_fields]
        )

    def rows(self, table, *columns):
        return collect_sorted_rows(Store(*self.places).read(table), *columns)

    def published(self, table, *columns):
        return collect_sorted_rows(
            publishing.fetch(Store(*self.places), table), *columns
        )

    def editions(self):
        """Return the (pharmacy, table, edition) of each published snapshot."""
        return set(
            self.rows(publishing.PUBLISHED_TABLES, *publishing.COPY_KEYS, "edition")
        )

    def balances(self):
        """Return the ledger balances and the closing balances."""
        balance_tables = (tables.LEDGER_ROWS, tables.CLOSING_BALANCES)
        return tuple(self.rows(table, "nom", "solde") for table in balance_tables)


def sale_line(amount):
    return f"2025-01-01 - Vente {amount},00 {amount},00"


def closing_balance_line(amount):
    return f"Solde final : {amount},00"
