"""Streaming upsert of crawled customer lines into the directory, tolerating out-of-order arrival.

A late line can reassign a key from a name that an earlier batch inserted. The stream therefore
stores the first line per crawl and key, plus the previous entry for each name it has written. Each
micro-batch recomputes the affected names and writes only those whose selected entry has changed.
All other entries are left unchanged, regardless of which job wrote them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.operators.directory import (
    CRAWL_CUSTOMER_KEYS,
    clean_customer_lines,
    get_latest_entries,
    deduplicate_crawl_customers,
)
from ardoise.plans.publishing import publish_changes
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Replace, Store
from ardoise.sources.tables import ACCOUNT_KEY, CUSTOMER_KEYS, DIRECTORY_LISTING, Table
from ardoise.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_available_batches,
    batch_tenant_filter,
    merge_with_retry,
)

# The key includes the name so that lines can be looked up by either customer key or name.
SIGHTINGS = Table(
    "sightings",
    "tenant_id bigint, crawl_id bigint, client_key string, page_no int, row_no int, nom string",
    key=("tenant_id", "crawl_id", "client_key", "nom"),
)

_ENTRY_TYPE = "struct<client_key string, crawl_id bigint>"
# ``displaced`` is the previous entry, or null if the name was not in the directory.
STREAMED_ENTRIES = Table(
    "streamed_entries",
    f"tenant_id bigint, nom string, entered {_ENTRY_TYPE}, displaced {_ENTRY_TYPE}",
    key=CUSTOMER_KEYS.key,
)


def merge_lines(store: Store, listing: DataFrame) -> None:
    """Merge one micro-batch of listing lines into the directory."""
    new_lines = materialize(deduplicate_crawl_customers(clean_customer_lines(listing)))
    tenant_filter = batch_tenant_filter(listing)

    def lookup(table: Table, keys: DataFrame) -> DataFrame:
        return store.snapshot(table).lookup(keys).where(tenant_filter)

    candidate_lines = materialize(
        new_lines.unionByName(lookup(SIGHTINGS, new_lines.select(CRAWL_CUSTOMER_KEYS)))
    )
    deduplicated_lines = deduplicate_crawl_customers(candidate_lines)
    account_keys = candidate_lines.select(ACCOUNT_KEY)
    unaffected_lines = lookup(SIGHTINGS, account_keys).join(
        new_lines, CRAWL_CUSTOMER_KEYS, "left_anti"
    )
    latest_entries = get_latest_entries(
        deduplicated_lines.unionByName(unaffected_lines)
    )
    changed_entries = materialize(
        _get_changed_entries(
            latest_entries,
            lookup(STREAMED_ENTRIES, account_keys),
            lookup(CUSTOMER_KEYS, account_keys),
        )
    )
    directory_updates = changed_entries.select(
        *ACCOUNT_KEY, F.coalesce("entered", "displaced").alias("entry")
    ).dropna()
    store.commit(
        Replace(SIGHTINGS, deduplicated_lines, keys=candidate_lines),
        Replace(
            STREAMED_ENTRIES,
            changed_entries.where("entered IS NOT NULL"),
            keys=changed_entries,
        ),
        Replace(
            CUSTOMER_KEYS,
            directory_updates.select(*ACCOUNT_KEY, "entry.*"),
            keys=changed_entries,
        ),
    )
    publish_changes(store, CUSTOMER_KEYS, among=listing)


def _get_changed_entries(
    latest_entries: DataFrame, streamed_entries: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return new ``STREAMED_ENTRIES`` rows for names whose latest entry changed or was removed."""
    entry = F.struct("client_key", "crawl_id")
    # If another job has overwritten the stream's entry, that job's entry becomes the one to restore.
    previous_entry = F.expr("if(listed = entered, displaced, listed)")
    return (
        latest_entries.select(*ACCOUNT_KEY, entry.alias("winner"))
        .join(streamed_entries, ACCOUNT_KEY, "full")
        .where("winner IS DISTINCT FROM entered")
        .join(
            directory.select(*ACCOUNT_KEY, entry.alias("listed")), ACCOUNT_KEY, "left"
        )
        .select(
            *ACCOUNT_KEY,
            previous_entry.alias("displaced"),
            F.col("winner").alias("entered"),
        )
    )


def stream_directory_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert crawled listing lines as they arrive and return the updated directory."""
    store = Store(spark, data_dir, store_dir)
    listing_stream = read_table_stream(store, DIRECTORY_LISTING, files_per_batch)
    run_available_batches(
        store,
        "directory_upsert",
        listing_stream,
        lambda batch_df: merge_with_retry(store, batch_df, merge_lines),
    )
    return store.read(CUSTOMER_KEYS)
