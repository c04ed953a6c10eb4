"""Derive statuses, outcomes and date coverage from the statement download log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ardoise.functions.downloads import (
    FETCH_ORDER_COLUMNS,
    download_status,
    fetch_order_key,
    is_usable,
    parse_statement_path,
)
from ardoise.operators.core.blocks import (
    assign_blocks,
    join_block_aggregates,
    aggregate_blocks,
)
from ardoise.operators.core.joins import skew_join
from ardoise.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY

# A run serves one request; a task is the download of one customer's statement within a run.
RUN_KEYS = ["tenant_id", "request_id"]
TASK_KEYS = [*RUN_KEYS, "client_key"]

# Backoff before each retry. A task is retried at most three times.
RETRY_WAIT_SECONDS = (0, 5, 10)


def deduplicate_attempts(downloads_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct download attempts with their run, timestamp, result and ``extra_cols``."""
    columns = [
        "statement_id",
        *RUN_KEYS,
        "fetched_at",
        "http_status",
        "size_bytes",
        *extra_cols,
    ]
    return downloads_df.select(*columns).distinct()


def _last_error() -> Column:
    return F.max_by(download_status(), F.when(~is_usable(), fetch_order_key())).alias(
        "last_error"
    )


def build_manifest(downloads_df: DataFrame) -> DataFrame:
    """Return each download's status, plus the customer key and start time parsed from its path."""
    return (
        deduplicate_attempts(downloads_df, "client_key", "file_path")
        .select(
            "statement_id",
            *CUSTOMER_KEY,
            download_status().alias("status"),
            *parse_statement_path("file_path"),
        )
        .withColumn("key_matches", F.col("path_key").eqNullSafe(F.col("client_key")))
        .drop("client_key")
    )


def get_unusable_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return the distinct downloads that produced no statement, with the failure reason."""
    failed_df = deduplicate_attempts(
        downloads_df.where(~is_usable()), "client_key", "file_path"
    )
    return failed_df.withColumn("reason", download_status())


def get_latest_statements(
    directory_df: DataFrame, downloads_df: DataFrame
) -> DataFrame:
    """Left join each directory entry to the latest usable download for its customer key."""
    usable_df = deduplicate_attempts(
        downloads_df.where(is_usable()), "client_key", "start_date", "end_date"
    )
    latest_df = usable_df.groupBy(*CUSTOMER_KEY).agg(
        F.count("*").alias("usable_count"),
        F.max(F.struct(*FETCH_ORDER_COLUMNS, "start_date", "end_date")).alias("newest"),
    )
    return skew_join(directory_df, latest_df, CUSTOMER_KEY, "left", by=["nom"]).select(
        *ACCOUNT_KEY,
        "client_key",
        F.coalesce("usable_count", F.lit(0)).alias("usable_count"),
        "newest.statement_id",
        "newest.fetched_at",
        "newest.start_date",
        "newest.end_date",
    )


def customer_outcomes(directory_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Classify each directory entry as ``processed``, ``failed`` or ``not_downloaded``."""
    download_summary_df = downloads_df.groupBy(*CUSTOMER_KEY).agg(
        F.bool_or(is_usable()).alias("delivered"), _last_error()
    )
    outcome = (
        F.when(F.isnull("delivered"), "not_downloaded")
        .when(F.col("delivered"), "processed")
        .otherwise("failed")
    )
    return skew_join(
        directory_df, download_summary_df, CUSTOMER_KEY, "left", by=["nom"]
    ).select(*ACCOUNT_KEY, "client_key", outcome.alias("outcome"), "last_error")


def compute_task_outcomes(downloads_df: DataFrame) -> DataFrame:
    """Classify each task as succeeded (first try or retried), due for retry, or out of retries."""
    attempts_df = assign_blocks(
        deduplicate_attempts(downloads_df, "client_key"), "statement_id"
    )
    tasks_df = aggregate_blocks(
        attempts_df,
        TASK_KEYS,
        F.count("*").alias("attempts"),
        F.min(F.when(is_usable(), fetch_order_key())).alias("success"),
        _last_error(),
    )
    mixed_results_df = tasks_df.where("success IS NOT NULL AND last_error IS NOT NULL")
    prior_failures_df = (
        join_block_aggregates(
            attempts_df.where(~is_usable()), mixed_results_df, TASK_KEYS
        )
        .where(fetch_order_key() < F.col("success"))
        .groupBy(*TASK_KEYS)
        .agg(F.count("*").alias("failures_before"))
    )
    succeeded = F.isnotnull("success")
    wait_seconds = F.when(
        ~succeeded, F.get(F.lit(list(RETRY_WAIT_SECONDS)), F.col("attempts") - 1)
    )
    outcome = (
        F.when(F.isnotnull("failures_before"), "retried")
        .when(succeeded, "first_try")
        .when(wait_seconds.isNull(), "failed")
        .otherwise("retry_due")
    )
    return tasks_df.join(prior_failures_df, TASK_KEYS, "left").select(
        *TASK_KEYS,
        "attempts",
        F.when(succeeded, F.coalesce("failures_before", F.lit(0)) + 1).alias(
            "success_no"
        ),
        "success.statement_id",
        outcome.alias("outcome"),
        wait_seconds.alias("wait_seconds"),
        "last_error",
    )


def compute_run_metrics(
    downloads_df: DataFrame, reconciliation_df: DataFrame
) -> DataFrame:
    """Return each run's processed and failed customer counts and latest-statement parse metrics."""
    tasks_df = (
        deduplicate_attempts(downloads_df, "client_key")
        .groupBy(*TASK_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("finished_at"),
            # A failed task keeps the ID of its last attempt to avoid null-key skew in the join below.
            F.max(F.struct(is_usable().alias("usable"), *FETCH_ORDER_COLUMNS)).alias(
                "best"
            ),
        )
        .select(
            *RUN_KEYS, "attempts", "finished_at", "best.usable", "best.statement_id"
        )
    )
    parsed_statements_df = reconciliation_df.withColumn("usable", F.lit(True))
    return (
        tasks_df.join(parsed_statements_df, ["statement_id", "usable"], "left")
        .fillna(0, ["row_count", "rejected_count"])
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count("*").alias("customers"),
            F.count_if("usable").alias("processed"),
            F.count_if(~F.col("usable")).alias("failed"),
            F.sum("row_count").alias("parsed_count"),
            F.sum("rejected_count").alias("rejected_count"),
            F.count_if(F.expr("usable AND row_count = 0")).alias("empty_statements"),
            F.count_if(F.col("status") == "unbalanced").alias("unbalanced_statements"),
            F.max("finished_at").alias("finished_at"),
        )
    )


def get_valid_periods(downloads_df: DataFrame) -> DataFrame:
    """Return the distinct usable downloads that cover at least one day."""
    periods_df = downloads_df.where(is_usable() & F.expr("start_date <= end_date"))
    return periods_df.select(
        *CUSTOMER_KEY, *FETCH_ORDER_COLUMNS, "start_date", "end_date"
    ).distinct()


def with_coverage_intervals(periods_df: DataFrame) -> DataFrame:
    """Add each period's contiguous interval number (``stretch``) and the ``gap_days`` before it.

    ``periods_df`` has one row per customer and ``start_date``, so the number of calendar days
    bounds the size of each window partition.
    """
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("start_date")
    covered_until = F.max("end_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = periods_df.withColumn(
        "gap_days", F.date_diff("start_date", covered_until) - 1
    )
    return gaps_df.withColumn(
        "stretch", F.count_if(F.col("gap_days") > 0).over(customer_window)
    )


def compute_coverage_intervals(downloads_df: DataFrame) -> DataFrame:
    """Merge each customer's usable statement periods into contiguous date intervals."""
    periods_df = (
        get_valid_periods(downloads_df)
        .groupBy(*CUSTOMER_KEY, "start_date")
        .agg(F.max("end_date").alias("end_date"), F.count("*").alias("statement_count"))
    )
    return (
        with_coverage_intervals(periods_df)
        .groupBy(*CUSTOMER_KEY, "stretch")
        .agg(
            F.min("start_date").alias("covered_from"),
            F.max("end_date").alias("covered_to"),
            F.sum("statement_count").alias("statement_count"),
            F.max(F.when(F.col("gap_days") > 0, F.col("gap_days"))).alias("gap_days"),
        )
        .drop("stretch")
    )
