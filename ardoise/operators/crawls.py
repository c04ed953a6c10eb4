"""Validate crawls of the portal's customer listing and extract customers from the fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.functions.contacts import client_key
from ardoise.functions.markup import (
    extract_all_elements,
    extract_first_element,
    has_element,
    extract_visible_text,
)
from ardoise.operators.core.blocks import with_previous_distinct_value
from ardoise.operators.core.ranking import last_per_key

CRAWL_KEYS = ["tenant_id", "crawl_id"]
CRAWL_PAGE_KEYS = [*CRAWL_KEYS, "page_no"]

# The cells that follow the customer name in each listing row.
CONTACT_COLUMNS = ("email", "telephone", "organisme", "immatriculation")

_FETCH_ORDER = ["fetched_at", "fetch_id"]


def _is_valid_fetch() -> Column:
    """Check that the fetch returned the requested page and not the login form."""
    page_label = extract_visible_text(
        extract_first_element(F.col("html"), "span", "page-no")
    )
    parsed_page_no = F.regexp_substr(page_label, F.lit(r"\A[0-9]+\z")).try_cast("int")
    return ~F.col("url").contains("login") & parsed_page_no.eqNullSafe(F.col("page_no"))


def _is_last_page() -> Column:
    return has_element(F.col("html"), "button", "next", "disabled")


def _is_crawl_complete(page_no: Column) -> Column:
    """Aggregate a crawl's pages into a completeness flag; ``page_no`` is null for rejected pages."""
    is_contiguous = (F.min(page_no) == 1) & (F.count(page_no) == F.max(page_no))
    return F.coalesce(is_contiguous & F.max_by("is_last", page_no), F.lit(False))


def audit_crawls(fetches_df: DataFrame) -> DataFrame:
    """Return each crawl's fetch and page counts and whether it reached the end without gaps."""
    validated_df = fetches_df.select(
        *CRAWL_PAGE_KEYS,
        *_FETCH_ORDER,
        _is_valid_fetch().alias("good"),
        _is_last_page().alias("is_last"),
    ).distinct()
    is_valid = F.col("good")
    pages_df = validated_df.groupBy(*CRAWL_PAGE_KEYS).agg(
        F.count("*").alias("fetch_count"),
        F.count_if(~is_valid).alias("bad_fetches"),
        F.max_by("is_last", F.when(is_valid, F.struct(*_FETCH_ORDER))).alias("is_last"),
    )
    accepted_page_no = F.when(F.expr("bad_fetches < fetch_count"), F.col("page_no"))
    return pages_df.groupBy(*CRAWL_KEYS).agg(
        F.sum("fetch_count").alias("fetch_count"),
        F.sum("bad_fetches").alias("bad_fetches"),
        F.count(accepted_page_no).alias("accepted_pages"),
        F.max(accepted_page_no).alias("last_page"),
        _is_crawl_complete(accepted_page_no).alias("complete"),
    )


def get_accepted_pages(fetches_df: DataFrame) -> DataFrame:
    """Return the latest valid fetch of each page, trimming its HTML to the customer table body."""
    table_html = extract_first_element(F.col("html"), "table", "customers")
    valid_df = fetches_df.where(_is_valid_fetch()).select(
        *CRAWL_PAGE_KEYS,
        *_FETCH_ORDER,
        _is_last_page().alias("is_last"),
        F.array_join(extract_all_elements(table_html, "tbody"), "").alias("body"),
        F.transform("row_urls", lambda url: client_key(url)).alias("client_keys"),
    )
    return last_per_key(valid_df, CRAWL_PAGE_KEYS, _FETCH_ORDER)


def get_latest_complete_crawls(pages_df: DataFrame) -> DataFrame:
    """Return each pharmacy's latest complete crawl, if any, from ``get_accepted_pages`` output."""
    return (
        pages_df.groupBy(*CRAWL_KEYS)
        .agg(_is_crawl_complete(F.col("page_no")).alias("complete"))
        .where("complete")
        .groupBy("tenant_id")
        .agg(F.max("crawl_id").alias("crawl_id"))
    )


def parse_page_rows(pages_df: DataFrame) -> DataFrame:
    """Parse every table body row from the output of ``get_accepted_pages``.

    A row missing its name cell or a contact cell is malformed: ``readable`` is false for that row
    and all later rows on the page.
    """

    def extract_cells(row: Column) -> Column:
        return F.struct(
            extract_all_elements(row, "th").alias("th"),
            extract_all_elements(row, "td").alias("td"),
        )

    def has_required_cells(row: Column) -> Column:
        return (F.size(row["th"]) > 0) & (F.size(row["td"]) >= len(CONTACT_COLUMNS))

    contact_cols = (
        extract_visible_text(F.get("row.td", i)).alias(name)
        for i, name in enumerate(CONTACT_COLUMNS)
    )
    parsed_df = pages_df.withColumn(
        "rows", F.transform(extract_all_elements(F.col("body"), "tr"), extract_cells)
    )
    return (
        parsed_df.withColumn(
            "first_broken",
            F.array_position(F.transform("rows", has_required_cells), False),
        )
        .select(
            *CRAWL_PAGE_KEYS,
            "client_keys",
            "first_broken",
            F.posexplode("rows").alias("at", "row"),
        )
        .select(
            *CRAWL_PAGE_KEYS,
            (F.col("at") + 1).alias("row_no"),
            extract_visible_text(F.get("row.th", 0)).alias("nom"),
            *contact_cols,
            F.get("client_keys", "at").alias("client_key"),
            F.expr("first_broken = 0 OR at + 1 < first_broken").alias("readable"),
        )
    )


def extract_customers(fetches_df: DataFrame) -> DataFrame:
    """Extract customers, with their contact fields and keys, from the fetched pages."""
    return (
        parse_page_rows(get_accepted_pages(fetches_df))
        .where("readable")
        .drop("readable")
    )


def find_missing_pages(listing_df: DataFrame) -> DataFrame:
    """Return the ranges of page numbers missing from each crawl, up to its highest page."""
    return (
        with_previous_distinct_value(
            listing_df.where("page_no >= 1"), CRAWL_KEYS, "page_no", "page_before"
        )
        .fillna(0, ["page_before"])
        .where("page_no - page_before > 1")
        .selectExpr(
            *CRAWL_KEYS,
            "page_before + 1 AS first_missing",
            "page_no - 1 AS last_missing",
            "page_no - page_before - 1 AS missing_pages",
        )
    )
