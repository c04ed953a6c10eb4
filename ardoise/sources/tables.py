"""Schemas for the input tables and the four tables maintained for each pharmacy.

Column names follow the portal's French: nom is the name, libelle the label, solde the balance.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# An account is identified by customer name within a pharmacy, using exact string matching.
ACCOUNT_KEY = ["tenant_id", "nom"]
# The portal identifies the same customer by client key.
CUSTOMER_KEY = ["tenant_id", "client_key"]


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``key`` lists the columns that upserts and replacements match on. If a key can have multiple
    rows, ``row_id`` lists the columns that distinguish them. Reading a missing ``required`` table
    is an error; any other table reads as empty until it is written. Declared columns missing from a
    file are read as null, so adding a column does not require a rewrite. A ``by_account`` table has
    many dated rows per account and uses the file layout in ``sources.layout``.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    row_id: tuple[str, ...] = ()
    required: bool = False
    by_account: bool = False

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.fieldNames()

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(f"NULL AS {name}" for name in self.columns)
        return self.conform(spark.sql(f"SELECT {null_columns} LIMIT 0"))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.fields
            )
        )


PHARMACIES = Table("pharmacies", "tenant_id bigint, login_email string", required=True)

REFRESH_REQUESTS = Table(
    "refresh_requests",
    "request_id bigint, tenant_id bigint, requested_at timestamp_ntz, choice string,"
    " args array<string>",
    required=True,
)

LISTING_PAGES = Table(
    "listing_pages",
    "fetch_id bigint, tenant_id bigint, crawl_id bigint, page_no int, fetched_at timestamp_ntz,"
    " url string, html string, row_urls array<string>",
    required=True,
)

DIRECTORY_LISTING = Table(
    "directory_listing",
    "crawl_id bigint, page_no int, row_no int, tenant_id bigint, seen_at timestamp_ntz, nom string,"
    " email string, telephone string, organisme string, immatriculation string, url string",
    required=True,
)

STATEMENT_FILES = Table(
    "statement_files",
    "statement_id bigint, tenant_id bigint, request_id bigint, client_key string, start_date date,"
    " end_date date, http_status int, file_path string, size_bytes bigint,"
    " fetched_at timestamp_ntz, landed_at timestamp_ntz",
    required=True,
)

STATEMENT_WORDS = Table(
    "statement_words",
    "statement_id bigint, page_no int, word_no int, word string, top_pos double",
    key=("statement_id",),
    row_id=("page_no", "word_no"),
    required=True,
)

# Landed files that have not been decoded yet. ``content`` is null if no file was received.
STATEMENT_PDFS = Table(
    "statement_pdfs",
    "statement_id bigint, tenant_id bigint, client_key string, file_path string,"
    " fetched_at timestamp_ntz, content binary",
    required=True,
)

_PRODUCT_LINE_SCHEMA = (
    "date_text string, reference string, produit string, quantite decimal(18,3),"
    " prix_unitaire decimal(18,4), remise decimal(18,4), prix_unitaire_remise decimal(18,4),"
    " total decimal(18,2), solde decimal(18,2)"
)

PRODUCT_BATCHES = Table(
    "product_batches",
    "batch_id bigint, tenant_id bigint, nom string, made_at timestamp_ntz,"
    f" solde_final decimal(18,2), entries array<struct<{_PRODUCT_LINE_SCHEMA}>>",
    required=True,
)

# ``crawl_id`` identifies the crawl that produced the entry.
CUSTOMER_KEYS = Table(
    "customer_keys",
    "tenant_id bigint, nom string, client_key string, crawl_id bigint",
    key=("tenant_id", "nom"),
)

# ``row_id`` is unique and orders the rows within an account. Posted rows also have their source
# ``statement_id`` and ``seq``, their position among that statement's transactions.
LEDGER_ROWS = Table(
    "ledger_rows",
    "row_id bigint, tenant_id bigint, nom string, date_text string, reference string,"
    " libelle string, total decimal(18,2), solde decimal(18,2), statement_id bigint, seq bigint",
    key=("tenant_id", "nom"),
    row_id=("row_id",),
    by_account=True,
)

# Closing balances come from statements (``stated``) and product batches (``delivered``). The latest
# from each source is kept, and ``solde`` comes from whichever source was applied last.
# ``displaced`` is the balance before any statement, restored if none turns out to have a balance.
CLOSING_BALANCES = Table(
    "closing_balances",
    "tenant_id bigint, nom string, solde decimal(18,2),"
    " stated struct<client_key string, fetched_at timestamp_ntz, statement_id bigint,"
    " solde decimal(18,2), displaced decimal(18,2)>,"
    " delivered struct<made_at timestamp_ntz, batch_id bigint, solde decimal(18,2)>",
    key=("tenant_id", "nom"),
)

# Every line has a unique ``row_id``; lines from a batch also have ``batch_id`` and ``entry_no``.
PRODUCT_ROWS = Table(
    "product_rows",
    f"row_id bigint, batch_id bigint, entry_no int, tenant_id bigint, nom string, {_PRODUCT_LINE_SCHEMA}",
    key=("tenant_id", "nom"),
    row_id=("row_id", "batch_id", "entry_no"),
    by_account=True,
)
