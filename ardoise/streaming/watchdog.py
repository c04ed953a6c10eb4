"""Alerts for statements whose download log row and words arrive too far apart.

A statement's log row and its words never arrive at the same instant, so alerts need a grace period.
Both streams are stamped with their arrival time and matched in a full outer join bounded by that
period. The join state holds only rows still within it. A row emitted without a match is overdue;
if its match arrives later, the two are merged in a table and the statement is reported as late.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.functions.downloads import is_usable
from ardoise.operators.lines import STATEMENT_KEYS
from ardoise.operators.requests import RUN_LIMIT_SECONDS
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Store, Upsert
from ardoise.sources.tables import CUSTOMER_KEY, STATEMENT_FILES, STATEMENT_WORDS, Table
from ardoise.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_available_batches,
    commit_stream_state,
)

ARRIVAL_TIMES = Table(
    "arrival_times",
    "statement_id bigint, tenant_id bigint, client_key string, usable boolean,"
    " logged_at timestamp, words_at timestamp",
    key=("statement_id",),
)


def stream_overdue_landings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    within_seconds: int = RUN_LIMIT_SECONDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """List statements whose log row and first words did not arrive within the grace period.

    ``alarm`` is ``no_words`` or ``unlogged`` while one side is missing, and ``late`` once it
    arrives. A statement is reported by the first batch or run after ``within_seconds`` has elapsed.
    """
    store = Store(spark, data_dir, store_dir)
    return watch_landings(store, F.current_timestamp(), within_seconds, files_per_batch)


def watch_landings(
    store: Store,
    clock: Column,
    within_seconds: int = RUN_LIMIT_SECONDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run ``stream_overdue_landings`` with a custom clock.

    ``clock`` must be the current time plus a non-decreasing offset.
    """

    def with_arrival_time(df: DataFrame, time_col: str) -> DataFrame:
        # An all-null heartbeat row in every batch advances the watermark while the source is idle.
        heartbeats = (
            store.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        with_heartbeats = df.unionByName(heartbeats.select(), allowMissingColumns=True)
        return with_heartbeats.withColumn(time_col, clock).withWatermark(
            time_col, "1 second"
        )

    def deduplicate_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid skew: otherwise every word of a long statement would go to the same join task.
        ids = pa.chunked_array([batch[0].unique() for batch in batches], pa.int64())
        yield pa.record_batch([ids.unique()], ["landed_id"])

    downloads = read_table_stream(store, STATEMENT_FILES, files_per_batch)
    words = read_table_stream(store, STATEMENT_WORDS, files_per_batch)
    log_rows = downloads.select(
        *STATEMENT_KEYS, *CUSTOMER_KEY, is_usable().alias("usable")
    )
    landed_ids = words.select(STATEMENT_KEYS).mapInArrow(
        deduplicate_ids, "landed_id bigint"
    )
    grace_period = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    logged_at = F.col("logged_at")
    is_on_time = F.col("words_at").between(
        logged_at - grace_period, logged_at + grace_period
    )
    joined = with_arrival_time(log_rows, "logged_at").join(
        with_arrival_time(landed_ids, "words_at"),
        F.expr("statement_id = landed_id") & is_on_time,
        "full",
    )
    run_available_batches(
        store,
        "overdue_landings",
        joined,
        lambda batch: _upsert_first_arrivals(store, batch),
        mode="append",
    )

    alarm = (
        F.when(logged_at.isNull(), "unlogged")
        .when(F.isnull("words_at"), F.when(F.col("usable"), "no_words"))
        .when(~is_on_time, "late")
    )
    alarms = store.read(ARRIVAL_TIMES).select(
        *STATEMENT_KEYS, *CUSTOMER_KEY, alarm.alias("alarm")
    )
    return alarms.where("alarm IS NOT NULL")


def _upsert_first_arrivals(store: Store, batch: DataFrame) -> None:
    """Upsert the earliest arrival time of each statement's log row and words."""
    keyed = batch.withColumn("statement_id", F.coalesce("statement_id", "landed_id"))
    new_arrivals = materialize(
        ARRIVAL_TIMES.conform(keyed.dropna(subset=STATEMENT_KEYS))
    )
    if not new_arrivals.isEmpty():
        stored_arrivals = store.snapshot(ARRIVAL_TIMES).lookup(
            new_arrivals.select(STATEMENT_KEYS)
        )
        min_exprs = (F.min(name).alias(name) for name in ARRIVAL_TIMES.columns[1:])
        merged = (
            new_arrivals.unionByName(stored_arrivals)
            .groupBy(STATEMENT_KEYS)
            .agg(*min_exprs)
        )
        commit_stream_state(store, Upsert(ARRIVAL_TIMES, merged))
