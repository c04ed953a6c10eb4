"""Store maintenance commands."""

from pyspark.sql import DataFrame, SparkSession

from ardoise.catalog import TABLES
from ardoise.plans.publishing import read_export, write_export
from ardoise.sources.store import Store
from ardoise.sources.tables import Table


def _get_table(table: str) -> Table:
    if table not in TABLES:
        raise ValueError(
            f"there is no table {table}; choose from {', '.join(sorted(TABLES))}"
        )
    return TABLES[table]


def read_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, table: str
) -> DataFrame:
    """Read the current contents of any table, such as rejected_lines or balance_warnings."""
    return Store(spark, data_dir, store_dir).read(_get_table(table))


def compact_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, table: str
) -> DataFrame:
    """Compact a table and all its changes into one sorted directory for faster reads."""
    store = Store(spark, data_dir, store_dir)
    store.compact(_get_table(table))
    return store.read(_get_table(table))


def download_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int,
    nom: str,
    csv_dir: str,
) -> DataFrame:
    """Write one customer's current CSV export to a new directory without reading other accounts."""
    store = Store(spark, data_dir, store_dir)
    write_export(store, tenant_id, nom, csv_dir)
    return read_export(store, tenant_id, nom)


COMMANDS = {
    command.__name__: command
    for command in (read_table, compact_table, download_export)
}
