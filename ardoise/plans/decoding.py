"""Jobs that ingest raw statement PDFs whose words have not been extracted yet."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.functions.downloads import (
    FETCH_ORDER_COLUMNS,
    HTTP_OK,
    STATUS_USABLE,
    file_status,
)
from ardoise.functions.money import money_sum
from ardoise.operators import accounts
from ardoise.operators.core.joins import repartition_for_fan_out, skew_join
from ardoise.operators.core.ranking import last_per_key
from ardoise.operators.glyphs import assemble_words, compute_character_positions
from ardoise.operators.lines import PAGE_KEYS, STATEMENT_KEYS
from ardoise.plans.posting import POSTED_STATEMENTS, StatementPosting
from ardoise.plans.publishing import publish_changes
from ardoise.sources import pdf
from ardoise.sources.landing import read_statement_pdfs
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Replace, Store
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    CUSTOMER_KEY,
    CUSTOMER_KEYS,
    LEDGER_ROWS,
    STATEMENT_PDFS,
    Table,
)

log = logging.getLogger(__name__)

FAILED_FILES = Table(
    "failed_files",
    "statement_id bigint, tenant_id bigint, client_key string, file_path string, status string",
    key=("statement_id",),
)


def decode(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated file metadata with a ``status``, and the words of the usable files.

    A failed file is marked ``no_file``, ``too_small`` or ``unreadable`` and does not affect others.
    """
    files_with_status = files.withColumn("size_bytes", F.length("content")).withColumn(
        "status", file_status()
    )
    # Duplicate rows yield identical pages, so one shuffle both repartitions and deduplicates them.
    pages = repartition_for_fan_out(
        pdf.split_pages(files_with_status.where(F.col("status") == STATUS_USABLE)),
        PAGE_KEYS,
    )
    pages = materialize(pages.dropDuplicates(PAGE_KEYS))
    strings = materialize(pdf.extract_strings(pages.where("NOT broken")))
    failures_by_stage = (
        df.where("broken").select(*STATEMENT_KEYS, "broken") for df in (pages, strings)
    )
    corrupt_files = materialize(DataFrame.union(*failures_by_stage).distinct())

    status = F.when(F.col("broken"), "unreadable").otherwise(F.col("status"))
    file_metadata = (
        files_with_status.drop("content")
        .distinct()
        .join(corrupt_files, STATEMENT_KEYS, "left")
    )
    valid_strings = skew_join(
        strings, corrupt_files, STATEMENT_KEYS, "left_anti", by=["page_no"]
    )
    return (
        materialize(file_metadata.withColumn("status", status).drop("broken")),
        assemble_words(compute_character_positions(valid_strings)),
    )


def _files(
    store: Store, landing_dir: str | None, tenant_id: int | None = None
) -> DataFrame:
    if landing_dir is None:
        return store.read(STATEMENT_PDFS)
    return read_statement_pdfs(store.spark, landing_dir, tenant_id)


def _build_failed_files_change(files: DataFrame) -> Replace:
    return Replace(
        FAILED_FILES, files.where(F.col("status") != STATUS_USABLE), keys=files
    )


def pdf_word_extraction(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Extract positioned words from statement PDFs and record failures in ``failed_files``.

    Files are read from ``landing_dir`` if given, otherwise from the ``statement_pdfs`` table.
    """
    store = Store(spark, data_dir, store_dir)
    files, words = decode(_files(store, landing_dir))
    store.commit(_build_failed_files_change(files))
    return words


def pdf_statement_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Post each customer's latest readable file, leaving the account unchanged if all files fail.

    Returns the ``outcome`` and resulting account state for every customer with a file.
    ``landing_dir`` holds the files of a single pharmacy, identified by ``tenant_id``.
    """
    if landing_dir and tenant_id is None:
        raise ValueError("say with tenant_id whose landing folder it is")
    store = Store(spark, data_dir, store_dir, tenant_id)
    files, words = decode(_files(store, landing_dir, tenant_id))
    flagged_files = files.withColumn("readable", F.col("status") == STATUS_USABLE)
    selected_files = last_per_key(
        flagged_files, CUSTOMER_KEY, ["readable", *FETCH_ORDER_COLUMNS]
    )
    account_files = materialize(
        skew_join(store.read(CUSTOMER_KEYS), selected_files, CUSTOMER_KEY, by=["nom"])
    )

    posted_statements = store.read(POSTED_STATEMENTS)
    pending_files = account_files.where("readable").join(
        posted_statements, [*ACCOUNT_KEY, *FETCH_ORDER_COLUMNS], "left_anti"
    )
    downloads = pending_files.selectExpr(
        "*", f"{HTTP_OK} AS http_status", "bigint(NULL) AS request_id"
    )
    StatementPosting(
        store, pending_files, downloads, reload=True, words=lambda _: words
    ).post(_build_failed_files_change(files))
    publish_changes(store, LEDGER_ROWS, CLOSING_BALANCES)
    if failed_count := account_files.where("NOT readable").count():
        log.warning(
            "%d customers have no readable file; see %s",
            failed_count,
            FAILED_FILES.name,
        )

    last_balances = accounts.get_last_balances(
        store.read(LEDGER_ROWS), money_sum("total").alias("total_sum")
    )
    outcome = (
        F.when(~F.col("readable"), F.col("status"))
        .when(F.col("row_count") > 0, "posted")
        .otherwise("emptied")
    )
    return (
        account_files.join(
            last_balances.withColumnRenamed("balance", "last_solde"),
            ACCOUNT_KEY,
            "left",
        )
        .join(
            accounts.select_closing_balances(store.read(CLOSING_BALANCES), "closing"),
            ACCOUNT_KEY,
            "left",
        )
        .fillna(0, ["row_count", "total_sum"])
        .withColumn("outcome", outcome)
        .select(
            *ACCOUNT_KEY,
            *STATEMENT_KEYS,
            "outcome",
            "row_count",
            "total_sum",
            "last_solde",
            "closing",
        )
    )
