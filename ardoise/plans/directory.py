"""Jobs that build, validate and maintain each pharmacy's customer directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.operators import crawls, directory, identity
from ardoise.operators.core.joins import skew_join
from ardoise.plans.publishing import publish_changes
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Replace, Store, Upsert
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CUSTOMER_KEYS,
    DIRECTORY_LISTING,
    LEDGER_ROWS,
    LISTING_PAGES,
    PHARMACIES,
    Table,
)

SKIPPED_ROWS = Table(
    "skipped_listing_rows",
    "tenant_id bigint, crawl_id bigint, page_no int, row_no int, nom string, client_key string,"
    " verdict string",
    key=("tenant_id", "crawl_id", "page_no", "row_no"),
)

DIRECTORY_HISTORY = Table(
    "directory_history",
    "tenant_id bigint, client_key string, version_no int, nom string, organisme string,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, sightings bigint",
)


def rebuild_directories(
    store: Store, fetches: DataFrame, only: DataFrame | None = None
) -> None:
    """Replace the directory of each pharmacy that has a complete crawl in ``fetches``.

    ``only`` restricts the rebuild to the given pharmacies. Rows of a selected crawl that do not
    become directory entries are written to ``skipped_listing_rows``.
    """
    if only is not None:
        tenants = only.select("tenant_id").distinct()
        fetches = skew_join(
            fetches, tenants, ["tenant_id"], "left_semi", by=["fetch_id"]
        )
    pages = materialize(crawls.get_accepted_pages(fetches))
    latest_crawls = crawls.get_latest_complete_crawls(pages)
    latest_pages = skew_join(
        pages, latest_crawls, crawls.CRAWL_KEYS, "left_semi", by=["page_no"]
    )
    rows = materialize(
        crawls.parse_page_rows(latest_pages).drop(*crawls.CONTACT_COLUMNS)
    )
    readable = rows.where("readable")
    unreadable = rows.where("NOT readable").withColumn("verdict", F.lit("unreadable"))
    skipped = directory.classify_customer_lines(readable).where("verdict <> 'kept'")
    existing = store.read(CUSTOMER_KEYS)
    outdated = skew_join(
        existing, latest_crawls, ["tenant_id"], "left_semi", by=["nom"]
    )
    store.commit(
        Replace(
            CUSTOMER_KEYS,
            directory.get_latest_entries(
                directory.deduplicate_crawl_customers(readable)
            ),
            outdated,
        ),
        Upsert(SKIPPED_ROWS, skipped.unionByName(unreadable.select(skipped.columns))),
    )


def directory_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Rebuild directories from the latest complete crawls, ignoring incomplete ones."""
    store = Store(spark, data_dir, store_dir, tenant_id)
    rebuild_directories(store, store.read(LISTING_PAGES))
    publish_changes(store, CUSTOMER_KEYS)
    return store.read(CUSTOMER_KEYS)


def directory_bootstrap(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """List each pharmacy's customers at login, first populating empty directories from a crawl."""
    store = Store(spark, data_dir, store_dir, tenant_id)
    populated_tenants = store.read(CUSTOMER_KEYS).selectExpr(
        "tenant_id", "'stored' AS origin"
    )
    tenants = materialize(
        store.read(PHARMACIES)
        .join(populated_tenants.distinct(), "tenant_id", "left")
        .select("tenant_id", F.coalesce("origin", F.lit("crawled")).alias("origin"))
    )
    empty_tenants = tenants.where("origin = 'crawled'")
    rebuild_directories(store, store.read(LISTING_PAGES), only=empty_tenants)
    publish_changes(store, CUSTOMER_KEYS)

    customers = skew_join(store.read(CUSTOMER_KEYS), tenants, ["tenant_id"], by=["nom"])
    ledger_accounts = (
        store.read(LEDGER_ROWS).selectExpr(*ACCOUNT_KEY, "true AS booked").distinct()
    )
    return customers.join(ledger_accounts, ACCOUNT_KEY, "left").select(
        *ACCOUNT_KEY, "client_key", "origin", F.isnotnull("booked").alias("has_ledger")
    )


def customer_directory(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
    nom: str | None = None,
) -> DataFrame:
    """Look up names and keys in the stored directory; an empty name matches all customers."""
    store = Store(spark, data_dir, store_dir)
    return store.read(CUSTOMER_KEYS, tenant_id, nom).select(*ACCOUNT_KEY, "client_key")


def crawl_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each crawl's successful and failed fetches, and check that it covers the listing."""
    return crawls.audit_crawls(Store(spark, data_dir, store_dir).read(LISTING_PAGES))


def listing_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract customers, their contact details and their keys from the fetched pages."""
    return crawls.extract_customers(
        Store(spark, data_dir, store_dir).read(LISTING_PAGES)
    )


def page_gaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the pages that are missing from delivered crawls and must be refetched."""
    return crawls.find_missing_pages(
        Store(spark, data_dir, store_dir).read(DIRECTORY_LISTING)
    )


def directory_dedup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each delivered customer line as kept or skipped, with the skip reason."""
    listing = Store(spark, data_dir, store_dir).read(DIRECTORY_LISTING)
    return directory.classify_customer_lines(directory.clean_customer_lines(listing))


def directory_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Upsert directory entries from the delivered crawls, without deleting any."""
    store = Store(spark, data_dir, store_dir, tenant_id)
    incoming = directory.deduplicate_crawl_customers(
        directory.clean_customer_lines(store.read(DIRECTORY_LISTING))
    )
    existing = store.read(CUSTOMER_KEYS)
    merged = materialize(
        directory.merge_entries(existing, directory.get_latest_entries(incoming))
    )
    store.commit(Upsert(CUSTOMER_KEYS, merged.where("outcome <> 'untouched'")))
    publish_changes(store, CUSTOMER_KEYS)
    return merged


def customer_contacts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest contact details per customer key, with placeholders removed."""
    return directory.get_latest_contacts(
        Store(spark, data_dir, store_dir).read(DIRECTORY_LISTING)
    )


def directory_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Diff consecutive crawls to find added, removed and renamed customers."""
    listing = Store(spark, data_dir, store_dir).read(DIRECTORY_LISTING)
    return directory.diff_consecutive_crawls(listing)


def directory_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each customer's name and insurer history (SCD type 2); the directory keeps none."""
    store = Store(spark, data_dir, store_dir)
    return store.save(
        DIRECTORY_HISTORY,
        directory.build_customer_versions(store.read(DIRECTORY_LISTING)),
    )


def homonym_customers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find customers of one pharmacy who share a name, and therefore a ledger."""
    store = Store(spark, data_dir, store_dir)
    contacts = directory.get_latest_contacts(store.read(DIRECTORY_LISTING))
    return identity.find_homonyms(
        contacts, store.read(CUSTOMER_KEYS), store.read(LEDGER_ROWS)
    )


def duplicate_customer_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster the customer keys of the same person or household by shared contact details."""
    listing = Store(spark, data_dir, store_dir).read(DIRECTORY_LISTING)
    return identity.cluster_by_contact(directory.get_latest_contacts(listing))


def read_lineages(store: Store, tenant_id: int | None = None) -> DataFrame:
    """Build lineages for the names in the stored directory and the delivered crawls."""
    crawled = directory.clean_customer_lines(store.read(DIRECTORY_LISTING, tenant_id))
    existing = store.read(CUSTOMER_KEYS, tenant_id)
    return identity.build_lineages(
        existing.unionByName(crawled.select(existing.columns))
    )


def account_lineage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Trace renames and homonyms to determine which names map to exactly one customer key."""
    return read_lineages(Store(spark, data_dir, store_dir))


def similar_customer_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find pairs of names in a directory with an edit distance of at most two."""
    return identity.find_similar_names(
        Store(spark, data_dir, store_dir).read(CUSTOMER_KEYS)
    )
