"""Jobs that query the stored tables with Spark SQL through the catalog."""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.plans import products, refresh
from ardoise.session import clone_session
from ardoise.sources.store import Store
from ardoise.sources.tables import PHARMACIES
from ardoise.sources.views import SYSTEM_COLUMNS, VIEWS, register_views


def store_sql(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    query: str,
    tenant_id: int | None = None,
) -> DataFrame:
    """Answer an SQL query over the stored tables, of all pharmacies or as one of them sees them.

    The tables are client_keys, simple_transactions, solde_final and detailed_transactions. Anything
    but a query is refused. The caller's own session keeps the names that it has.
    """
    session = clone_session(spark)
    register_views(Store(session, data_dir, store_dir, tenant_id))
    try:
        # Only queries parse inside parentheses, so this rejects DDL and DML.
        return session.sql(f"({query.strip().removesuffix(';')}\n)")
    except AnalysisException as exc:
        raise ValueError(f"cannot answer the query: {exc}") from exc


def column_names(spark: SparkSession, name: str) -> list[str]:
    """Return a table's non-system column names, or an empty list if it is not in the catalog."""
    if not spark.catalog.tableExists(name):
        return []
    return [
        column.name
        for column in spark.catalog.listColumns(name)
        if column.name not in SYSTEM_COLUMNS
    ]


def profile_columns(spark: SparkSession, pharmacies: DataFrame) -> DataFrame:
    """Return the position and the row, null and distinct counts of each view column, per tenant."""
    return reduce(
        DataFrame.union, (_profile_view(spark, name, pharmacies) for name in VIEWS)
    )


def _profile_view(spark: SparkSession, name: str, pharmacies: DataFrame) -> DataFrame:
    columns = column_names(spark, name)
    exploded_values = F.posexplode(
        F.array(*(F.col(column).cast("string") for column in columns))
    )
    # Pre-aggregate by value to spread large tenants across all tasks and avoid skew.
    counts = (
        spark.table(name)
        .select("tenant_id", exploded_values.alias("place", "value"))
        .groupBy("tenant_id", "place", "value")
        .count()
        .groupBy("tenant_id", "place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    exploded_names = F.posexplode(F.lit(columns)).alias("place", "column_name")
    tenant_columns = pharmacies.select("tenant_id", exploded_names)
    return tenant_columns.join(counts, ["tenant_id", "place"], "left").select(
        "tenant_id",
        F.lit(name).alias("table_name"),
        "column_name",
        (F.col("place") + 1).alias("column_no"),
        *(F.coalesce(metric, F.lit(0)).alias(metric) for metric in counts.columns[2:]),
    )


def column_profile(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Profile the columns of the SQL views, with row, null and distinct counts per tenant."""
    store = Store(spark, data_dir, store_dir, tenant_id)
    register_views(store)
    return profile_columns(spark, store.read(PHARMACIES))


def store_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register the SQL views, refresh all tables, and profile their columns through the views.

    The views remain registered in the session and reflect later refreshes.
    """
    store = Store(spark, data_dir, store_dir)
    register_views(store)
    refresh.refresh_directories_and_ledgers(store)
    products.append_delivered_batches(store)
    return profile_columns(spark, store.read(PHARMACIES))
