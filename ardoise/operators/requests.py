"""Parse refresh requests and resolve them to the customers and movements they cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.functions.dates import day_literal, parse_iso_date, seconds_interval
from ardoise.functions.downloads import is_usable
from ardoise.functions.text import empty_to_null
from ardoise.operators.accounts import display_columns
from ardoise.operators.core.blocks import assign_blocks_by_sampling, row_number, scan
from ardoise.operators.core.joins import skew_join
from ardoise.operators.downloads import RUN_KEYS, TASK_KEYS, deduplicate_attempts
from ardoise.period import FIRST_DAY
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import ACCOUNT_KEY

# Menu option codes and the run timeout.
DIRECTORY_CHOICE = "1"
STATEMENTS_CHOICE = "4"
RUN_LIMIT_SECONDS = 900


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each raw request into a job type and either validated arguments or an error status.

    ``args`` is empty, ``[start, end]`` or ``[customer name, start, end]``. A request without
    arguments covers all customers from ``FIRST_DAY`` through the day before the request.
    """
    args = F.col("args")
    arg_count = F.coalesce(F.array_size("args"), F.lit(0))
    request_date = F.col("requested_at").cast("date")
    start = F.col("start_date")
    end = F.col("end_date")
    job = F.col("job")
    parsed_requests = requests.withColumns(
        {
            "job": F.when(F.col("choice") == DIRECTORY_CHOICE, "directory").when(
                F.col("choice") == STATEMENTS_CHOICE, "statements"
            ),
            "nom": F.when(arg_count == 3, empty_to_null(F.get(args, 0))),
            "start_date": F.when(arg_count == 0, day_literal(FIRST_DAY)).otherwise(
                parse_iso_date(F.get(args, arg_count - 2))
            ),
            "end_date": F.when(arg_count == 0, F.date_sub(request_date, 1)).otherwise(
                parse_iso_date(F.get(args, arg_count - 1))
            ),
        }
    )
    status = (
        F.when(~arg_count.isin(0, 2, 3), "bad_arguments")
        .when(job.isNull(), "bad_choice")
        .when(job == "directory", "ok")
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(start < day_literal(FIRST_DAY), "start_too_early")
        .when(start > end, "start_after_end")
        .when(end > request_date, "end_in_future")
        .otherwise("ok")
    )
    is_valid_statement_request = F.expr("job = 'statements' AND status = 'ok'")
    return parsed_requests.withColumn("status", status).select(
        "request_id",
        "tenant_id",
        "requested_at",
        "job",
        "status",
        *(
            F.when(is_valid_statement_request, F.col(name)).alias(name)
            for name in ("nom", "start_date", "end_date")
        ),
    )


def get_statement_requests(requests: DataFrame) -> DataFrame:
    """Return the valid statement requests; ``nom`` is null if a request covers all customers."""
    return (
        parse_requests(requests)
        .where("job = 'statements' AND status = 'ok'")
        .drop("job", "status")
    )


def get_single_customer_requests(requests: DataFrame) -> DataFrame:
    """Return the valid statement requests that target a single customer."""
    return get_statement_requests(requests).where("nom IS NOT NULL")


def build_single_customer_tasks(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Inner-join single-customer requests to the directory to add ``client_key``."""
    customer_keys = directory.select(*ACCOUNT_KEY, "client_key")
    return skew_join(
        get_single_customer_requests(requests),
        customer_keys,
        ACCOUNT_KEY,
        by=["request_id"],
    )


def build_worklist(
    requests: DataFrame, directory: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Build one download task per request and covered customer, with its attempts and status."""
    all_customer_requests = (
        get_statement_requests(requests).where("nom IS NULL").drop("nom")
    )
    customer_keys = directory.select(*ACCOUNT_KEY, "client_key")
    tasks = skew_join(
        customer_keys, all_customer_requests, ["tenant_id"], by=["nom"], fan_out=True
    )
    tasks = tasks.unionByName(build_single_customer_tasks(requests, directory))
    attempt_stats = (
        deduplicate_attempts(downloads, "client_key")
        .groupBy(*TASK_KEYS)
        .agg(F.count("*").alias("attempts"), F.bool_or(is_usable()).alias("delivered"))
    )
    status = (
        F.when(F.isnull("client_key"), "no_key")
        .when(F.col("delivered"), "done")
        .when(F.isnotnull("attempts"), "failed")
        .otherwise("pending")
    )
    return skew_join(tasks, attempt_stats, TASK_KEYS, "left", by=["nom"]).select(
        "request_id",
        "nom",
        "tenant_id",
        "client_key",
        "start_date",
        "end_date",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        status.alias("status"),
    )


def compute_fulfilment(
    statement_requests: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Summarize the downloads made within the run timeout for each statement request.

    ``statement_requests`` is the output of ``get_statement_requests``.
    """
    statement_requests = statement_requests.select(*RUN_KEYS, "requested_at")
    requested_at = F.col("requested_at")
    within_limit = F.col("fetched_at").between(
        requested_at, requested_at + seconds_interval(RUN_LIMIT_SECONDS)
    )
    matched_downloads = skew_join(
        downloads, statement_requests, RUN_KEYS, by=["statement_id"]
    )
    attempt_stats = (
        deduplicate_attempts(matched_downloads.where(within_limit))
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_usable()).alias("usable_count"),
            F.min(F.when(is_usable(), F.col("fetched_at"))).alias("first_usable_at"),
        )
    )
    status = (
        F.when(F.col("usable_count") > 0, "served")
        .when(F.col("attempts") > 0, "failing")
        .otherwise("timed_out")
    )
    request_stats = statement_requests.join(attempt_stats, RUN_KEYS, "left").fillna(
        0, ["attempts", "usable_count"]
    )
    return request_stats.withColumn("status", status)


def get_requested_movements(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger movements for each single-customer request, numbered for display."""
    # Include the year in the join key so that a request does not match an account's full history.
    years = F.sequence(F.year("start_date"), F.year("end_date")).cast("array<string>")
    # Spark's size estimate ignores ``explode``, so materialize to get accurate size statistics.
    request_years = materialize(
        get_single_customer_requests(requests).withColumn("year_text", F.explode(years))
    )
    ledger_with_year = ledger.withColumn("year_text", F.left("date_text", F.lit(4)))
    requested_movements = materialize(
        skew_join(
            ledger_with_year,
            request_years,
            [*ACCOUNT_KEY, "year_text"],
            by=["row_id"],
            fan_out=True,
        )
        .where(
            parse_iso_date("date_text").between(F.col("start_date"), F.col("end_date"))
        )
        .select("request_id", *ledger.columns)
    )
    blocks = assign_blocks_by_sampling(requested_movements, ["request_id"], ["row_id"])
    numbered_movements = scan(blocks, ["request_id"], ["row_id"], seq=row_number())
    return numbered_movements.select(
        "request_id", "seq", *ACCOUNT_KEY, *display_columns()
    )
