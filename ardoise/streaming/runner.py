"""Helpers for running streaming queries that write to a store.

A run processes the files that arrived since the previous run in bounded micro-batches and then
stops, unless ``spark.ardoise.streamInterval`` is set. Spark's checkpoint in the store tracks the
processed files. After a crash Spark replays the last batch, so every batch handler must be an
idempotent merge. Late rows are never dropped; they are processed like any other.

Streams run concurrently with other jobs and with each other. Every batch starts from the store's
latest commit. It updates the accounting tables through ``merge_with_retry``, as a writer scoped to
the batch's pharmacies, and the stream's own tables through ``commit_stream_state``, as a writer
scoped to no pharmacy.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from ardoise.operators.core.joins import scan_filter
from ardoise.settings import STREAM_INTERVAL
from ardoise.sources.pharmacies import NO_PHARMACIES, Pharmacies
from ardoise.sources.scratch import materialize, scratch_scope
from ardoise.sources.store import Append, ConflictError, Store
from ardoise.sources.tables import Table

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
# Number of times a batch is retried after a commit conflict before the stream fails.
MAX_RETRIES = 5


def read_file_stream(
    spark: SparkSession, schema: str, pattern: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files that match a glob pattern as a stream."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def read_table_stream(store: Store, table: Table, files_per_batch: int) -> DataFrame:
    """Read an input table as a file stream."""
    # Using a glob lets the path be either a single file or a directory.
    pattern = f"{store.data_dir}/{{{table.name}.parquet}}"
    return read_file_stream(store.spark, table.schema, pattern, files_per_batch)


def batch_tenant_filter(batch: DataFrame) -> Column:
    """Build a predicate that lets scans skip pharmacies that are not in the batch.

    If the batch contains very many pharmacies, the predicate may match others as well.
    """
    return scan_filter(batch.select("tenant_id").distinct()).condition


def merge_with_retry(
    store: Store, batch: DataFrame, merge_fn: Callable[[Store, DataFrame], None]
) -> None:
    """Call ``merge_fn`` with a store scoped to the batch's pharmacies and the batch itself.

    If another job commits for one of those pharmacies first, retry from the latest commit.
    """
    scoped_store = Store(
        store.spark, store.data_dir, store.root, Pharmacies.around(batch)
    )
    for _ in range(MAX_RETRIES):
        try:
            return merge_fn(scoped_store, batch)
        except ConflictError as conflict:
            log.info("merging a batch again: %s", conflict)
            scoped_store.reopen()
    return merge_fn(scoped_store, batch)


def commit_stream_state(store: Store, *changes: Append) -> None:
    """Commit to tables owned by a single stream, without conflicting with any pharmacy's job."""
    Store(store.spark, store.data_dir, store.root, NO_PHARMACIES).commit(*changes)
    store.reopen()


def run_available_batches(
    store: Store,
    name: str,
    stream: DataFrame,
    merge_fn: Callable[[DataFrame], object],
    mode: str = "update",
) -> None:
    """Call ``merge_fn`` on each micro-batch until all available input is processed.

    For a streaming aggregation, each batch contains the updated groups.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        store.reopen()
        # A batch can be evaluated only once, and its own session has adaptive query execution off.
        with scratch_scope():
            merge_fn(materialize(batch, store.spark))

    interval = store.spark.conf.get(STREAM_INTERVAL, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    store.reopen()
