"""Jobs that publish per-pharmacy data stores and customer CSV exports.

Both write plain Parquet. A new edition (version) is written alongside the previous one and becomes
current only when a commit references it. Editions are partitioned by tenant, so that access can be
granted per directory. With thousands of tenants, small-file overhead would dominate the runtime.
An edition with more tenants than ``spark.ardoise.maxOwnFolders`` is therefore *pooled*: it is
hash-partitioned into a fixed number of directories and sorted by tenant, so a single-tenant read
scans only part of one partition.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F

from ardoise.functions.contacts import store_name
from ardoise.functions.money import MONEY_TYPE, money_sum
from ardoise.operators.accounts import EXPORT_SUFFIX, build_export_records
from ardoise.operators.core.digests import hash_sum, row_hash
from ardoise.operators.core.joins import scan_filter, semi_join, skew_join
from ardoise.operators.identity import derive_store_names
from ardoise.settings import get_block_rows, get_max_tenant_dirs
from ardoise.sources.files import HadoopFileSystem
from ardoise.sources.scratch import materialize
from ardoise.sources.store import (
    Replace,
    Store,
    Upsert,
    VerificationError,
    run_concurrently,
)
from ardoise.sources.tables import (
    ACCOUNT_KEY,
    CLOSING_BALANCES,
    CUSTOMER_KEYS,
    LEDGER_ROWS,
    PHARMACIES,
    PRODUCT_ROWS,
    Table,
)
from ardoise.sources.views import refresh_views

# Maps each table in a pharmacy's store to the amount column that is summed for verification.
STORE_TABLES = {
    CUSTOMER_KEYS: None,
    LEDGER_ROWS: "total",
    CLOSING_BALANCES: "solde",
    PRODUCT_ROWS: "total",
}

PUBLISHED_TABLES = Table(
    "published_tables",
    "tenant_id bigint, table_name string, store_name string, row_count bigint,"
    " account_count bigint, amount_sum decimal(28,2), digest decimal(38,0), edition string",
    key=("tenant_id", "table_name"),
)

# Tracks which edition contains each account's latest export.
EXPORTS = Table(
    "exports",
    "tenant_id bigint, nom string, file_name string, edition string",
    tuple(ACCOUNT_KEY),
)
_EXPORT_RECORDS = Table(
    "export_records",
    "tenant_id bigint, nom string, line_no bigint, file_name string, csv_line string",
)

# A "copy" is one published table for one tenant.
COPY_KEYS = list(PUBLISHED_TABLES.key)
_METRIC_COLUMNS = ["row_count", "account_count", "amount_sum", "digest"]

# Assigns each tenant to a partition in a pooled edition. Existing editions depend on this formula.
_NUM_POOLS = 32
_POOL_EXPR = f"pmod(hash(tenant_id), {_NUM_POOLS})"
# Target maximum number of row blocks per output file.
_BLOCKS_PER_FILE = 16


def needs_pools(rows: DataFrame) -> bool:
    """Return whether ``rows`` has too many tenants to write one partition per tenant."""
    return rows.select("tenant_id").distinct().count() > get_max_tenant_dirs(
        rows.sparkSession
    )


def get_editions_dir(store: Store, table: Table, pooled: bool) -> str:
    """Return the base path of a table's editions.

    Partitions are laid out as ``edition=<name>/tenant_id=<id>`` or ``.../pool=<number>``.
    """
    return f"{store.root}/{'pooled' if pooled else 'published'}/{table.name}"


def build_edition_writer(
    rows: DataFrame, pooled: bool, order: Sequence[str], sizes: Row | None = None
) -> DataFrameWriter:
    """Build a partitioned writer for an edition, sorting by ``order`` within each tenant.

    If provided, ``sizes`` holds the ``total`` row count and that of the ``largest`` tenant.
    """
    prepared = rows.withColumn("pool", F.expr(_POOL_EXPR)) if pooled else rows
    layout_cols = ["pool", "tenant_id"] if pooled else ["tenant_id"]
    rows_per_file = _BLOCKS_PER_FILE * get_block_rows(rows.sparkSession)
    if sizes is None or sizes.largest > rows_per_file:
        # Range partitioning splits a large tenant across tasks, but sampling evaluates the input twice.
        return prepared.orderBy(*layout_cols, *order).write.partitionBy(layout_cols[0])
    if pooled:
        files_per_pool = sizes.total // (_NUM_POOLS * rows_per_file) + 1
        partition_id = F.expr(
            f"int(pool * {files_per_pool} + pmod(xxhash64(tenant_id), {files_per_pool}))"
        )
        repartitioned = prepared.repartitionById(
            _NUM_POOLS * files_per_pool, partition_id
        )
    else:
        repartitioned = prepared.repartition("tenant_id")
    return repartitioned.sortWithinPartitions(*layout_cols, *order).write.partitionBy(
        layout_cols[0]
    )


def _write_by_tenant(
    rows: DataFrame,
    folder: str,
    pooled: bool,
    order: Sequence[str],
    sizes: Row | None = None,
) -> None:
    build_edition_writer(rows, pooled, order, sizes).parquet(folder)


def _read_edition_path(
    store: Store, table: Table, pooled: bool, path: str = "", **options: bool
) -> DataFrame:
    """Read a subpath of the table's editions, including the ``edition`` column.

    Returns an empty DataFrame if the path does not exist.
    """
    base_path = get_editions_dir(store, table, pooled)
    existing_paths = (
        [base_path + path]
        if HadoopFileSystem(store.spark, base_path).exists(base_path + path)
        else []
    )
    schema = f"{table.schema}, edition string{', pool int' if pooled else ''}"
    reader = store.spark.read.schema(schema).options(**options)
    return (reader.option("basePath", base_path) if existing_paths else reader).parquet(
        *existing_paths
    )


def _read_single_copy(
    store: Store, table: Table, listing: DataFrame, **options: bool
) -> DataFrame:
    """Read the single tenant and edition in ``listing`` without listing other partitions."""
    if (entry := listing.withColumn("pool", F.expr(_POOL_EXPR)).first()) is None:
        return table.empty(store.spark)
    edition_path = f"/edition={entry.edition}"
    pooled = HadoopFileSystem(store.spark, store.root).exists(
        get_editions_dir(store, table, True) + edition_path
    )
    partition_dir = f"pool={entry.pool}" if pooled else f"tenant_id={entry.tenant_id}"
    rows = _read_edition_path(
        store, table, pooled, f"{edition_path}/{partition_dir}", **options
    )
    return rows.where(F.col("tenant_id") == entry.tenant_id).select(table.columns)


def _read_unpooled_copies(
    store: Store, table: Table, listing: DataFrame, **options: bool
) -> DataFrame:
    """Read the copies in ``listing`` that are stored in per-tenant partitions."""
    # A join key combining both partition columns lets Spark prune every non-current partition.
    partition_key = F.concat_ws("/", "edition", "tenant_id").alias("folder")
    rows = _read_edition_path(store, table, False, **options).select("*", partition_key)
    row_keys = ["nom", *table.row_id]
    current = skew_join(
        rows, listing.select(partition_key), ["folder"], "left_semi", by=row_keys
    )
    return current.select(table.columns)


def _read_pooled_copies(
    store: Store, table: Table, listing: DataFrame, **options: bool
) -> DataFrame:
    """Read the pooled copies in ``listing``, scanning only the pools that contain them."""
    edition_dirs = HadoopFileSystem(store.spark, store.root).names_in(
        get_editions_dir(store, table, True)
    )
    pooled_listing = listing.where(
        F.col("edition").isin([name.partition("=")[2] for name in edition_dirs])
    )
    # Materialize for accurate size statistics, so the listing is broadcast and the rows are not shuffled.
    targets = materialize(
        pooled_listing.select(
            "tenant_id", F.concat_ws("/", "edition", F.expr(_POOL_EXPR)).alias("folder")
        )
    )
    # Safe to collect: bounded by the number of partition directories Spark already lists.
    partitions = [
        partition for (partition,) in targets.select("folder").distinct().collect()
    ]
    rows = _read_edition_path(store, table, True, **options)
    rows = rows.withColumn("folder", F.concat_ws("/", "edition", "pool"))
    rows = rows.where(F.col("folder").isin(partitions))
    row_keys = ["nom", *table.row_id]
    return skew_join(rows, targets, targets.columns, "left_semi", by=row_keys).select(
        table.columns
    )


def _with_copy_metrics(
    copies: DataFrame, rows_by_table: dict[Table, DataFrame]
) -> DataFrame:
    """Add verification metrics from ``rows_by_table`` to each tenant and table in ``copies``."""
    metrics = [
        rows.groupBy("tenant_id").agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("nom").alias("account_count"),
            money_sum(STORE_TABLES[table] or F.lit(0).cast(MONEY_TYPE)).alias(
                "amount_sum"
            ),
            hash_sum(row_hash(table.columns)).alias("digest"),
        )
        for table, rows in rows_by_table.items()
    ]
    return copies.join(
        reduce(DataFrame.unionByName, metrics), COPY_KEYS, "left"
    ).fillna(0, _METRIC_COLUMNS)


def get_tenants_with_table(copies: DataFrame, table: Table) -> DataFrame:
    """Return the tenant IDs that have an entry for ``table`` in ``copies``."""
    return copies.where(F.col("table_name") == table.name).select("tenant_id")


def find_stale_copies(
    store: Store,
    tables: Iterable[Table],
    among: DataFrame | None = None,
    read_back: bool = False,
) -> DataFrame:
    """Return the copies whose source has changed since publication, with the source metrics.

    ``among`` restricts the check to the tenants in that DataFrame. With ``read_back``, every copy
    is read, and those that no longer match their recorded metrics are also considered stale.
    """
    pharmacies, tenant_filter = store.read(PHARMACIES), F.lit(True)
    if among is not None:
        among = materialize(among.select("tenant_id").distinct())
        tenant_filter = scan_filter(among).condition
        pharmacies = semi_join(
            pharmacies.where(tenant_filter), among, ["tenant_id"], by=["tenant_id"]
        )
    sources = {
        table: store.snapshot(table)
        .of(store.pharmacies)
        .near(among)
        .rows()
        .where(tenant_filter)
        for table in tables
    }
    copies = pharmacies.select(
        "tenant_id",
        F.explode(F.lit([table.name for table in sources])).alias("table_name"),
        store_name("login_email").alias("store_name"),
    )
    expected = _with_copy_metrics(copies, sources)
    published = store.read(PUBLISHED_TABLES).where(tenant_filter)
    if read_back and store.exists(PUBLISHED_TABLES):
        rows_by_table = {
            table: fetch(store, table, skip_unreadable=True) for table in sources
        }
        published = published.join(
            find_modified_copies(store, rows_by_table), COPY_KEYS, "left_anti"
        )
    return materialize(expected.join(published, expected.columns, "left_anti"))


def write_copies(store: Store, stale_copies: DataFrame) -> None:
    """Write the output of ``find_stale_copies`` as a new edition, verify it, then commit it."""
    size_aggs = F.sum("row_count").alias("total"), F.max("row_count").alias("largest")
    sizes = {
        row.table_name: row
        for row in stale_copies.groupBy("table_name").agg(*size_aggs).collect()
    }
    if not (tables := [table for table in STORE_TABLES if table.name in sizes]):
        return
    edition = store.new_edition()
    pooled = needs_pools(stale_copies)
    path = f"/edition={edition}"
    output_dirs = {
        table: get_editions_dir(store, table, pooled) + path for table in tables
    }

    def write_and_read_back(table: Table) -> DataFrame:
        tenants = get_tenants_with_table(stale_copies, table)
        sort_cols = ["nom", *table.row_id]
        source = store.snapshot(table).of(store.pharmacies).near(tenants).rows()
        rows = semi_join(source, tenants, ["tenant_id"], by=sort_cols)
        _write_by_tenant(rows, output_dirs[table], pooled, sort_cols, sizes[table.name])
        return _read_edition_path(store, table, pooled, path)

    written = dict(
        zip(
            tables,
            run_concurrently(store.spark, write_and_read_back, tables),
            strict=True,
        )
    )
    actual = materialize(
        _with_copy_metrics(stale_copies.drop(*_METRIC_COLUMNS), written)
    )
    if mismatches := actual.join(stale_copies, stale_copies.columns, "left_anti").take(
        5
    ):
        raise VerificationError(
            f"edition {edition} differs from its source, as in {mismatches}"
        )
    store.commit(Upsert(PUBLISHED_TABLES, actual.withColumn("edition", F.lit(edition))))


def publish(
    store: Store, tables: Iterable[Table], among: DataFrame | None = None
) -> None:
    """Write and verify the copies of the tables whose source has changed."""
    write_copies(store, find_stale_copies(store, tables, among))


def publish_changes(
    store: Store, *tables: Table, among: DataFrame | None = None
) -> None:
    """Propagate a committed change to the SQL views and the published copies.

    Copies are written only if the store has been published before. Pass the affected tenants as
    ``among`` to avoid scanning the others.
    """
    refresh_views(store)
    if store.exists(PUBLISHED_TABLES):
        publish(store, tables, among)


def store_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
) -> DataFrame:
    """Publish a verified copy of each pharmacy's four tables.

    Existing copies are read back and skipped if they match their source. After this job has run,
    any job or stream that changes one of the tables republishes it.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    write_copies(store, find_stale_copies(store, STORE_TABLES, read_back=True))
    # Every copy was just read back, and a remaining mismatch would have failed the job.
    return (
        store.read(PUBLISHED_TABLES)
        .join(store.read(PHARMACIES), "tenant_id", "left_semi")
        .selectExpr(
            *COPY_KEYS, "store_name", "row_count", "amount_sum", "true AS verified"
        )
    )


def _get_edition_listing(
    store: Store, table: Table, tenant_id: int | None = None
) -> DataFrame:
    entries = store.read(PUBLISHED_TABLES, tenant_id).where(
        F.col("table_name") == table.name
    )
    return entries.select("tenant_id", "edition")


def read_published(store: Store, tenant_id: int, table: Table) -> DataFrame:
    """Read a tenant's published table, or return an empty DataFrame if it was never published."""
    return _read_single_copy(
        store, table, _get_edition_listing(store, table, tenant_id)
    )


def fetch(
    store: Store,
    table: Table,
    among: DataFrame | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read a published table for the store's tenants, optionally restricted to those in ``among``.

    Missing copies are treated as empty.
    """
    listing, (tenant_ids, modulus) = (
        _get_edition_listing(store, table),
        store.pharmacies,
    )
    if among is not None:
        listing = listing.join(among, "tenant_id", "left_semi")
    if len(tenant_ids) == 1 and not modulus:
        return _read_single_copy(
            store, table, listing, ignoreCorruptFiles=skip_unreadable
        )
    fs = HadoopFileSystem(store.spark, store.root)
    dfs = [
        read_copies(store, table, listing, ignoreCorruptFiles=skip_unreadable)
        for pooled, read_copies in (
            (False, _read_unpooled_copies),
            (True, _read_pooled_copies),
        )
        if fs.exists(get_editions_dir(store, table, pooled))
    ]
    return reduce(DataFrame.union, dfs) if dfs else table.empty(store.spark)


def find_modified_copies(
    store: Store, rows_by_table: dict[Table, DataFrame]
) -> DataFrame:
    """Return the keys of copies whose rows no longer match the metrics recorded at publication."""
    table_names = [table.name for table in rows_by_table]
    recorded = store.read(PUBLISHED_TABLES).where(F.col("table_name").isin(table_names))
    actual = _with_copy_metrics(recorded.select(*COPY_KEYS), rows_by_table)
    return materialize(
        actual.join(recorded, actual.columns, "left_anti").select(*COPY_KEYS)
    )


def tenant_slug(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Derive each pharmacy's store name from its login and flag duplicate names."""
    return derive_store_names(Store(spark, data_dir, store_dir).read(PHARMACIES))


def export_accounts(
    store: Store, ledger: DataFrame, stale_accounts: DataFrame, csv_dir: str | None
) -> DataFrame:
    """Export the accounts in ``ledger`` as CSV documents and return the export records.

    Previous exports of ``stale_accounts`` are invalidated even if no new export replaces them.
    Exports of all other accounts are unchanged.
    """
    edition = store.new_edition()
    records = materialize(build_export_records(ledger))
    pooled = needs_pools(records)
    output_dir = f"{get_editions_dir(store, _EXPORT_RECORDS, pooled)}/edition={edition}"
    _write_by_tenant(records, output_dir, pooled, ["nom", "line_no"])
    entries = records.where("line_no = 0").withColumn("edition", F.lit(edition))
    store.commit(
        Replace(
            EXPORTS,
            entries,
            entries.select(ACCOUNT_KEY).union(stale_accounts.select(ACCOUNT_KEY)),
        )
    )
    if csv_dir:
        _write_documents(records, csv_dir)
    return records


def read_last_export(store: Store, tenant_id: int, nom: str) -> DataFrame:
    """Read the records of an account's latest export, ordered by line number."""
    name_filter = F.col("nom") == nom
    records = _read_single_copy(
        store, _EXPORT_RECORDS, store.read(EXPORTS, tenant_id).where(name_filter)
    )
    return records.where(name_filter).orderBy("line_no")


def ledger_csv_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tenant_id: int | None = None,
    nom: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Export all or selected accounts as CSV documents and return the export records.

    Records are stored as UTF-8 rows sorted by tenant, name and line number; the ``exports`` table
    maps each account to its edition. With ``csv_dir``, the documents are also written there as
    text, at the cost of one file per account.
    """
    store = Store(spark, data_dir, store_dir, tenant_id)
    ledger = store.read_once(LEDGER_ROWS, nom=nom)
    previous_exports = store.read(EXPORTS, nom=nom)
    return export_accounts(store, ledger, previous_exports, csv_dir)


def _write_documents(records: DataFrame, folder: str) -> None:
    """Write CSV text to ``tenant_id=<id>/account=<SHA-256 of name>``; hashing keeps paths valid."""
    documents = records.withColumn("account", F.sha2("nom", 256))
    ordered = documents.orderBy("tenant_id", "account", "line_no")
    lines = ordered.select("tenant_id", "account", "csv_line")
    lines.write.partitionBy("tenant_id", "account").text(folder)


def read_export(store: Store, tenant_id: int, nom: str) -> DataFrame:
    """Build an account's export records from its current ledger, ordered by line number."""
    account_ledger = store.read(LEDGER_ROWS, tenant_id, nom).where(F.col("nom") == nom)
    return build_export_records(account_ledger).orderBy("line_no")


def write_export(store: Store, tenant_id: int, nom: str, folder: str) -> str:
    """Write an account's CSV document to a new directory and return its download filename.

    A very large account produces several part files, to be concatenated in filename order.
    """
    read_export(store, tenant_id, nom).select("csv_line").write.text(folder)
    return nom + EXPORT_SUFFIX
