"""Streaming jobs that monitor statement downloads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ardoise.functions.dates import seconds_interval
from ardoise.functions.downloads import HTTP_OK, is_usable
from ardoise.operators.downloads import deduplicate_attempts
from ardoise.operators.requests import compute_fulfilment, get_statement_requests
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Append, Store, Upsert
from ardoise.sources.tables import REFRESH_REQUESTS, STATEMENT_FILES, Table
from ardoise.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_available_batches,
    commit_stream_state,
    batch_tenant_filter,
)

LATE_AFTER_SECONDS = 900
SESSION_GAP_SECONDS = 900

DOWNLOAD_HEALTH = Table(
    "download_health",
    "tenant_id bigint, hour_start timestamp_ntz, attempts bigint, http_failures bigint,"
    " bad_files bigint, usable_count bigint, usable_bytes bigint, late_count bigint",
    key=("tenant_id", "hour_start"),
)

# Downloads aggregated into tumbling windows (slots). A slot is as long as the session gap, so it
# never contains two sessions.
DOWNLOAD_SLOTS = Table(
    "download_slots",
    "tenant_id bigint, slot_start timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz,"
    " attempts bigint, failures bigint",
    key=("tenant_id", "slot_start"),
)

# Deduplication state: the keys of the downloads already counted in each aggregate table.
_ATTEMPT = ("tenant_id", "statement_id")
_ATTEMPT_SCHEMA = "tenant_id bigint, statement_id bigint"
HEALTH_COUNTED = Table("download_health_counted", _ATTEMPT_SCHEMA, _ATTEMPT)
SLOTS_COUNTED = Table("download_slots_counted", _ATTEMPT_SCHEMA, _ATTEMPT)
_DEDUP_TABLES = {DOWNLOAD_HEALTH: HEALTH_COUNTED, DOWNLOAD_SLOTS: SLOTS_COUNTED}

# Functions for merging partial aggregates across batches. Columns not listed here are summed.
_MERGE_AGGREGATES = {"first_at": F.min, "last_at": F.max}

RECEIVED_ATTEMPTS = Table(
    "received_attempts",
    "statement_id bigint, tenant_id bigint, request_id bigint, fetched_at timestamp_ntz,"
    " http_status int, size_bytes bigint",
    key=("tenant_id", "request_id"),
    row_id=("statement_id",),
)

REQUEST_FULFILMENT = Table(
    "request_fulfilment",
    "request_id bigint, tenant_id bigint, requested_at timestamp_ntz, attempts bigint,"
    " usable_count bigint, first_usable_at timestamp_ntz, status string",
    key=("request_id",),
)


def _aggregate_by_window(
    store: Store,
    table: Table,
    downloads: DataFrame,
    window_duration: str,
    *aggregates: Column,
) -> DataFrame:
    """Incrementally aggregate deduplicated downloads by pharmacy and fetch-time window.

    The counted ids are committed atomically with the aggregates, so neither a duplicate, however
    late it arrives, nor a batch replayed after a crash is counted twice.
    """
    dedup_table = _DEDUP_TABLES[table]
    dedup_key = list(_ATTEMPT)
    key = list(table.key)
    merge_exprs = [
        _MERGE_AGGREGATES.get(name, F.sum)(name).alias(name)
        for name in table.columns[len(key) :]
    ]

    def merge_batch(batch: DataFrame) -> None:
        tenant_filter = batch_tenant_filter(batch)
        seen_ids = (
            store.snapshot(dedup_table)
            .lookup(batch.select(dedup_key))
            .where(tenant_filter)
        )
        new_rows = materialize(batch.distinct().join(seen_ids, dedup_key, "left_anti"))
        windows = new_rows.groupBy(
            "tenant_id", F.window("fetched_at", window_duration).start.alias(key[1])
        )
        batch_totals = materialize(
            windows.agg(F.count("*").alias("attempts"), *aggregates)
        )
        stored_totals = (
            store.snapshot(table).lookup(batch_totals.select(key)).where(tenant_filter)
        )
        totals = batch_totals.unionByName(stored_totals).groupBy(*key).agg(*merge_exprs)
        commit_stream_state(store, Append(dedup_table, new_rows), Upsert(table, totals))

    run_available_batches(
        store,
        table.name,
        downloads.select(*RECEIVED_ATTEMPTS.columns, "landed_at"),
        merge_batch,
    )
    return store.read(table)


def stream_download_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count usable, failed and late downloads per pharmacy and hour."""
    store = Store(spark, data_dir, store_dir)
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    is_late = F.col("landed_at") > F.col("fetched_at") + seconds_interval(
        LATE_AFTER_SECONDS
    )
    return _aggregate_by_window(
        store,
        DOWNLOAD_HEALTH,
        read_table_stream(store, STATEMENT_FILES, files_per_batch),
        "1 hour",
        F.count_if(~is_http_ok).alias("http_failures"),
        F.count_if(is_http_ok & ~is_usable()).alias("bad_files"),
        F.count_if(is_usable()).alias("usable_count"),
        F.sum(F.when(is_usable(), F.col("size_bytes")).otherwise(0)).alias(
            "usable_bytes"
        ),
        F.count_if(is_late).alias("late_count"),
    )


def sessionize(slots: DataFrame) -> DataFrame:
    """Merge each pharmacy's slots into sessions. The slot count is bounded by elapsed time."""
    tenant_window = Window.partitionBy("tenant_id").orderBy("slot_start")
    is_new_session = F.col("first_at") >= F.lag("last_at").over(
        tenant_window
    ) + seconds_interval(SESSION_GAP_SECONDS)
    return (
        slots.withColumn("resumes", is_new_session)
        .withColumn("session_no", F.count_if("resumes").over(tenant_window))
        .groupBy("tenant_id", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
        )
        .drop("session_no")
    )


def stream_download_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each pharmacy's downloads with a 15-minute inactivity gap.

    Spark's session windows would require a watermark and send all of a pharmacy's rows to one task.
    Storing an aggregate per fixed slot instead accepts late rows and distributes the work by time.
    """
    store = Store(spark, data_dir, store_dir)
    slots = _aggregate_by_window(
        store,
        DOWNLOAD_SLOTS,
        read_table_stream(store, STATEMENT_FILES, files_per_batch),
        f"{SESSION_GAP_SECONDS} seconds",
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count_if(~is_usable()).alias("failures"),
    )
    return sessionize(slots)


def stream_request_fulfilment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Report whether each statement request got a usable download within the time limit.

    Requests and downloads can arrive in either order with unbounded delay, so both are stored in
    tables rather than in stream-stream join state. Each batch recomputes only the affected requests.
    """
    store = Store(spark, data_dir, store_dir)
    requests = get_statement_requests(
        read_table_stream(store, REFRESH_REQUESTS, files_per_batch)
    )
    downloads = read_table_stream(store, STATEMENT_FILES, files_per_batch)
    request_cols = ["request_id", "tenant_id", "requested_at"]

    def update_fulfilment(events: DataFrame) -> None:
        attempts = deduplicate_attempts(events.where("statement_id IS NOT NULL"))
        request_keys = materialize(events.select(*RECEIVED_ATTEMPTS.key).distinct())
        tenant_filter = batch_tenant_filter(request_keys)
        stored_requests = (
            store.snapshot(REQUEST_FULFILMENT)
            .lookup(request_keys.select("request_id"))
            .where(tenant_filter)
        )
        stored_attempts = (
            store.snapshot(RECEIVED_ATTEMPTS).lookup(request_keys).where(tenant_filter)
        )
        new_requests = events.where("statement_id IS NULL")
        affected_requests = (
            new_requests.select(request_cols)
            .union(stored_requests.select(request_cols))
            .distinct()
        )
        fulfilment = compute_fulfilment(
            affected_requests, stored_attempts.unionByName(attempts)
        )
        commit_stream_state(
            store,
            Append(RECEIVED_ATTEMPTS, attempts),
            Upsert(REQUEST_FULFILMENT, fulfilment),
        )

    events = requests.select(request_cols).unionByName(
        downloads.select(RECEIVED_ATTEMPTS.columns), allowMissingColumns=True
    )
    run_available_batches(store, "request_fulfilment", events, update_fulfilment)
    return store.read(REQUEST_FULFILMENT)
