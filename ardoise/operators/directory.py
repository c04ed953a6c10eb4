"""Build directory entries, contact records and customer history from crawled customer lines.

Each crawl is deduplicated by customer key, keeping the first line. The directory is keyed by name,
so when several deduplicated lines share a name, the last one becomes the directory entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.functions import contacts
from ardoise.functions.text import collapse_whitespace
from ardoise.operators.core.blocks import (
    assign_blocks_by_sampling,
    key_sum,
    previous_non_null,
    row_number,
    scan,
    with_previous_distinct_value,
)
from ardoise.operators.core.joins import skew_join
from ardoise.operators.core.ranking import first_per_key, last_per_key
from ardoise.operators.crawls import CONTACT_COLUMNS, CRAWL_KEYS
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY

LINE_ORDER = ["page_no", "row_no"]
CRAWL_CUSTOMER_KEYS = [*CRAWL_KEYS, "client_key"]

_CRAWL_ORDER = ["crawl_id", *LINE_ORDER]


def clean_customer_lines(listing_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return listing lines with a cleaned name, the key parsed from the URL, and ``extra_cols``."""
    return listing_df.select(
        *CRAWL_KEYS,
        *LINE_ORDER,
        collapse_whitespace("nom").alias("nom"),
        contacts.client_key("url").alias("client_key"),
        *extra_cols,
    )


def deduplicate_crawl_customers(lines_df: DataFrame) -> DataFrame:
    """Keep the first line for each non-null customer key in each crawl."""
    return first_per_key(
        lines_df.where("client_key IS NOT NULL"), CRAWL_CUSTOMER_KEYS, LINE_ORDER
    )


def get_latest_entries(deduped_df: DataFrame) -> DataFrame:
    """Return the latest entry for each name in the output of ``deduplicate_crawl_customers``."""
    return last_per_key(deduped_df, ACCOUNT_KEY, _CRAWL_ORDER).select(
        *ACCOUNT_KEY, "client_key", "crawl_id"
    )


def classify_customer_lines(lines_df: DataFrame) -> DataFrame:
    """Classify each distinct line as ``no_key``, ``repeated_key``, ``replaced`` or ``kept``."""
    lines_df = lines_df.select(*CRAWL_KEYS, *LINE_ORDER, "nom", "client_key")
    deduped_df = deduplicate_crawl_customers(lines_df)
    entries_df = last_per_key(deduped_df, [*CRAWL_KEYS, "nom"], LINE_ORDER)
    # Union and group by line to avoid the skew that a join on key or name could cause.
    stages_df = (
        lines_df.withColumn("stage", F.lit(0))
        .unionByName(deduped_df.withColumn("stage", F.lit(1)))
        .unionByName(entries_df.withColumn("stage", F.lit(2)))
    )
    verdict = (
        F.when(F.isnull("client_key"), "no_key")
        .when(F.max("stage") == 0, "repeated_key")
        .when(F.max("stage") == 1, "replaced")
        .otherwise("kept")
    )
    return stages_df.groupBy(*_CRAWL_ORDER, *ACCOUNT_KEY, "client_key").agg(
        verdict.alias("verdict")
    )


def merge_entries(directory_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Upsert entries into the directory by name and record the merge outcome for each name."""
    existing_df = directory_df.select(
        *ACCOUNT_KEY, F.struct("client_key").alias("stored")
    )
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("crawl_id"), "untouched")
        .when(F.col("client_key") == F.col("stored.client_key"), "confirmed")
        .otherwise("updated")
    )
    return existing_df.join(entries_df, ACCOUNT_KEY, "full").select(
        *ACCOUNT_KEY,
        F.coalesce("client_key", "stored.client_key").alias("client_key"),
        "crawl_id",
        outcome.alias("outcome"),
    )


def get_latest_contacts(listing_df: DataFrame) -> DataFrame:
    """Return one cleaned contact record per customer key, taken entirely from its latest line."""
    lines_df = clean_customer_lines(listing_df, *CONTACT_COLUMNS).where(
        "client_key IS NOT NULL"
    )
    return last_per_key(lines_df, CUSTOMER_KEY, _CRAWL_ORDER).select(
        *CUSTOMER_KEY,
        "nom",
        contacts.clean_email("email").alias("email"),
        contacts.clean_phone("telephone").alias("telephone"),
        contacts.clean_insurer("organisme").alias("organisme"),
        contacts.clean_registration("immatriculation").alias("immatriculation"),
    )


def diff_consecutive_crawls(listing_df: DataFrame) -> DataFrame:
    """Return the customers added, removed or renamed between consecutive crawls of a pharmacy."""
    crawl_pairs_df = with_previous_distinct_value(
        listing_df, ["tenant_id"], "crawl_id", "earlier"
    )
    # A crawl appears in at most two comparisons: once as the later side, once as the earlier.
    comparisons_df = materialize(
        crawl_pairs_df.where("earlier IS NOT NULL")
        .selectExpr("tenant_id", "earlier", "crawl_id AS later")
        .withColumn("crawl_id", F.explode(F.array("earlier", "later")))
    )
    old_name = F.col("old_nom")
    new_name = F.col("new_nom")
    change_kind = (
        F.when(old_name.isNull(), "added")
        .when(new_name.isNull(), "removed")
        .otherwise("renamed")
    )
    return (
        skew_join(
            deduplicate_crawl_customers(clean_customer_lines(listing_df)),
            comparisons_df,
            CRAWL_KEYS,
            by=["client_key"],
        )
        .groupBy(*CUSTOMER_KEY, "earlier", "later")
        .agg(
            F.max(F.expr("if(crawl_id = earlier, nom, NULL)")).alias("old_nom"),
            F.max(F.expr("if(crawl_id = later, nom, NULL)")).alias("new_nom"),
        )
        .where(~old_name.eqNullSafe(new_name))
        .select(
            "tenant_id",
            F.col("later").alias("crawl_id"),
            "client_key",
            F.col("earlier").alias("previous_crawl_id"),
            change_kind.alias("change_kind"),
            old_name,
            new_name,
        )
    )


def build_customer_versions(listing_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and insurer, with validity intervals."""
    snapshots_df = materialize(
        deduplicate_crawl_customers(
            clean_customer_lines(listing_df, "organisme", "seen_at")
        ).select(
            *CRAWL_CUSTOMER_KEYS,
            F.struct(
                "nom", contacts.clean_insurer("organisme").alias("organisme")
            ).alias("card"),
            F.col("seen_at").alias("valid_from"),
        )
    )
    lagged_df = scan(
        assign_blocks_by_sampling(snapshots_df, CUSTOMER_KEY, ["crawl_id"]),
        CUSTOMER_KEY,
        ["crawl_id"],
        card_before=previous_non_null("card"),
        sighting_no=row_number(),
        all_sightings=key_sum(F.lit(1)),
    )
    changes_df = lagged_df.where("card IS DISTINCT FROM card_before").drop(
        "card_before"
    )
    versions_df = materialize(
        scan(changes_df, CUSTOMER_KEY, ["crawl_id"], version_no=row_number())
    )
    next_versions_df = versions_df.where("version_no > 1").selectExpr(
        *CUSTOMER_KEY,
        "version_no - 1 AS version_no",
        "valid_from AS valid_to",
        "sighting_no AS ends_at",
    )
    return versions_df.join(
        next_versions_df, [*CUSTOMER_KEY, "version_no"], "left"
    ).selectExpr(
        *CUSTOMER_KEY,
        "CAST(version_no AS int) AS version_no",
        "card.*",
        "valid_from",
        "valid_to",
        "coalesce(ends_at, all_sightings + 1) - sighting_no AS sightings",
    )
