"""Physical layout of tables with many rows per account, optimized for data skipping.

* Directories are *partitioned* by a hash bucket of the pharmacy. A filter on a pharmacy prunes
  partitions, as does a join with a job's pharmacies, through dynamic partition pruning.
* A full table write is also *bucketed* by account. Each account is then in a single file, and
  dropping replaced accounts does not shuffle the table. A large account would skew its bucket,
  so it is salted into *slices*, which are bucketed independently.
* Bucket files are sorted in *Z-order* of account and date. Each row group then spans few accounts
  and few dates, so its statistics allow it to be skipped when filtering by account or by period.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from hashlib import sha256
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ardoise.operators.core.blocks import bisect_rank
from ardoise.operators.core.sizes import fits_broadcast
from ardoise.settings import get_block_rows
from ardoise.sources.files import HadoopFileSystem
from ardoise.sources.tables import ACCOUNT_KEY, Table

PHARMACY_BUCKET = "pharmacy_bucket"
SLICE = "account_slice"
Z_ORDER = "z_order"

# Each directory uses one of these partition counts, based on its size. With n partitions, values
# start at n, so readers can enumerate a pharmacy's candidate partitions without knowing the count.
_PARTITION_COUNTS = (8, 16, 32, 64, 128, 256)
_MIN_BUCKETS, _MAX_BUCKETS = 2, 2**14
# Target row groups (one block of rows each) per bucket, or per file once _MAX_BUCKETS is reached.
_GROUPS_PER_BUCKET = 256
_SALTS_PER_BUCKET = 4
_SAMPLES_PER_SLICE, _MIN_SAMPLES = 4, 2048
# Accounts and dates are each ranked into 2**_Z_ORDER_BITS quantile bins.
_Z_ORDER_BITS = 6

_catalog_lock = Lock()


def _tenant_partition_expr(tenant_expr: str, num_partitions: int | str) -> str:
    return f"{num_partitions} + pmod(hash({tenant_expr}), {num_partitions})"


def prune_tenant_partitions(rows: DataFrame, tenant_ids: Sequence[int]) -> DataFrame:
    """Filter a scan to the partitions that may contain the given pharmacies."""
    partition_exprs = (
        _tenant_partition_expr(f"{int(tenant_id)}L", n)
        for tenant_id in tenant_ids
        for n in _PARTITION_COUNTS
    )
    return rows.where(f"{PHARMACY_BUCKET} IN ({', '.join(partition_exprs) or 'NULL'})")


def prune_tenant_partitions_dynamically(
    rows: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Like ``prune_tenant_partitions``, but prune dynamically by a DataFrame of ``tenant_id``s."""
    candidate_partitions = (
        tenants.select(
            "tenant_id", F.explode(F.lit(list(_PARTITION_COUNTS))).alias("partitions")
        ).selectExpr(
            f"{_tenant_partition_expr('tenant_id', 'partitions')} AS {PHARMACY_BUCKET}"
        )
        # Always true, but dynamic partition pruning requires a filter on this side of the join.
        .where(F.col(PHARMACY_BUCKET) >= _PARTITION_COUNTS[0])
    )
    # There are only about 500 possible partition values, which bounds the broadcast size.
    return rows.join(
        F.broadcast(candidate_partitions.distinct()), PHARMACY_BUCKET, "left_semi"
    )


def write_partitioned(rows: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Write an incremental change to a table as partitioned Parquet, without a shuffle."""
    with_partition = rows.withColumn(
        PHARMACY_BUCKET,
        F.expr(_tenant_partition_expr("tenant_id", _PARTITION_COUNTS[0])),
    )
    sorted_rows = with_partition.sortWithinPartitions(PHARMACY_BUCKET, *sort_cols)
    sorted_rows.write.partitionBy(PHARMACY_BUCKET).parquet(path)


def z_order(first_rank: Column, second_rank: Column) -> Column:
    """Interleave the bits of two ranks into a Z-order value."""
    spread_bits = F.lit([int(f"{rank:b}", 4) for rank in range(2**_Z_ORDER_BITS)])
    return 2 * spread_bits[first_rank] + spread_bits[second_rank]


def _quantile_rank(value: Column, sorted_sample: list, data_type: str) -> Column:
    """Return the index of the value's quantile bin, with boundaries taken from a sorted sample."""
    boundaries = [
        sorted_sample[len(sorted_sample) * i >> _Z_ORDER_BITS]
        for i in range(1, 2**_Z_ORDER_BITS)
        if sorted_sample
    ]
    return bisect_rank(
        value,
        F.from_json(F.lit(json.dumps(boundaries)), f"array<{data_type}>"),
        _Z_ORDER_BITS,
    )


def _account_date_z_order(sample: list[Row]) -> Column:
    accounts = sorted((row.tenant_id or 0, row.nom or "") for row in sample)
    account_structs = [dict(zip(ACCOUNT_KEY, account)) for account in accounts]
    return z_order(
        _quantile_rank(
            F.col("date_text"), sorted(row.date_text or "" for row in sample), "string"
        ),
        _quantile_rank(
            F.struct(*ACCOUNT_KEY),
            account_structs,
            "struct<tenant_id: bigint, nom: string>",
        ),
    )


class BucketedFolder(NamedTuple):
    """The output of a full table write. Spark gets its bucket spec from the session catalog."""

    spark: SparkSession
    table: Table
    folder: str
    buckets: int
    # (tenant id, name, slice count) for each account that is salted into multiple slices.
    long_accounts: list[tuple[int, str | None, int]]

    @classmethod
    def open(cls, spark: SparkSession, table: Table, folder: str) -> "BucketedFolder":
        layout_json = HadoopFileSystem(spark, folder).read_text(
            f"{folder}/_layout.json"
        )
        return cls(spark, table, folder, **json.loads(layout_json))

    @classmethod
    def write(
        cls, table: Table, rows: DataFrame, stats_source: DataFrame, folder: str
    ) -> None:
        """Write ``rows``, planning the layout from a count and sample of equivalent ``stats_source``."""
        spark = rows.sparkSession
        row_count = stats_source.count()
        num_files = math.ceil(row_count / (_GROUPS_PER_BUCKET * get_block_rows(spark)))
        num_buckets = min(max(num_files, _MIN_BUCKETS), _MAX_BUCKETS)
        candidate_counts = (
            n for n in _PARTITION_COUNTS if n * num_buckets >= num_files
        )
        num_partitions = next(candidate_counts, _PARTITION_COUNTS[-1])

        # The bucket limit caps the collected sample at roughly 250,000 rows.
        num_slices = _SALTS_PER_BUCKET * num_buckets
        fraction = min(
            1.0, max(_SAMPLES_PER_SLICE * num_slices, _MIN_SAMPLES) / max(row_count, 1)
        )
        sample = (
            stats_source.select(*ACCOUNT_KEY, "date_text")
            .sample(fraction, seed=0)
            .collect()
        )
        account_counts = Counter(row[:2] for row in sample)
        slice_counts = (
            (*account, math.ceil(n * num_slices / len(sample)))
            for account, n in account_counts.items()
        )
        layout = {
            "buckets": num_buckets,
            "long_accounts": [entry for entry in slice_counts if entry[-1] > 1],
        }
        target = cls(spark, table, folder, **layout)

        with_layout = target._with_slice_counts(rows).select(
            *rows.columns,
            _salted_bucket_key(F.pmod(F.xxhash64("row_id"), "slices")).alias(SLICE),
            _account_date_z_order(sample).alias(Z_ORDER),
            F.expr(_tenant_partition_expr("tenant_id", num_partitions)).alias(
                PHARMACY_BUCKET
            ),
        )
        # One task per output file, using the same hash as Spark's bucketing.
        file_index = (F.col(PHARMACY_BUCKET) - num_partitions) * num_buckets + F.pmod(
            F.hash(SLICE), num_buckets
        )
        (
            with_layout.repartitionById(num_partitions * num_buckets, file_index)
            .write.format("parquet")
            .options(
                path=folder, **{"parquet.block.row.count.limit": get_block_rows(spark)}
            )
            .partitionBy(PHARMACY_BUCKET)
            .bucketBy(num_buckets, SLICE)
            .sortBy(Z_ORDER, *ACCOUNT_KEY, "row_id")
            .saveAsTable(target._name)
        )
        # The table is external, so this only drops the catalog entry. Readers re-register on demand.
        spark.sql(f"DROP TABLE {target._name}")
        HadoopFileSystem(spark, folder).write_text(
            f"{folder}/_layout.json", json.dumps(layout)
        )

    def scan(self) -> DataFrame:
        """Return all rows, including the layout columns."""
        with _catalog_lock:
            if not self.spark.catalog.tableExists(self._name):
                self._register()
        return self.spark.table(self._name)

    def of_account(self, rows: DataFrame, tenant_id: int, nom: str) -> DataFrame:
        """Prune a ``scan`` to the buckets that contain the given account."""
        slice_counts = {
            (tenant, name): num_slices
            for tenant, name, num_slices in self.long_accounts
        }
        salts = range(slice_counts.get((tenant_id, nom), 1))
        return rows.where(
            F.col(SLICE).isin([f"{tenant_id}/{salt}/{nom}" for salt in salts])
        )

    def without(self, rows: DataFrame, accounts: DataFrame) -> DataFrame:
        """Anti-join a ``scan`` with ``accounts``, broadcasting or shuffling only the accounts."""
        salted_accounts = self._with_slice_counts(accounts).withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        slice_keys = salted_accounts.select(
            _salted_bucket_key(F.col("number")).alias(SLICE)
        )
        join_strategy = "broadcast" if fits_broadcast(accounts) else "shuffle_hash"
        return rows.join(slice_keys.hint(join_strategy), SLICE, "left_anti")

    @property
    def _name(self) -> str:
        identifier = f"{self.spark.sparkContext.applicationId} {self.folder}"
        return (
            f"ardoise_{self.table.name}_{sha256(identifier.encode()).hexdigest()[:16]}"
        )

    def _register(self) -> None:
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE {self._name}
                ({self.table.schema}, {SLICE} string, {Z_ORDER} int, {PHARMACY_BUCKET} int)
            USING parquet PARTITIONED BY ({PHARMACY_BUCKET})
            CLUSTERED BY ({SLICE}) SORTED BY ({Z_ORDER}) INTO {self.buckets} BUCKETS
            LOCATION '{location}'
        """)
        self.spark.catalog.recoverPartitions(self._name)
        # Without size statistics, Spark assumes the maximum table size when planning joins.
        self.spark.sql(f"ANALYZE TABLE {self._name} COMPUTE STATISTICS NOSCAN")

    def _with_slice_counts(self, rows: DataFrame) -> DataFrame:
        records = [
            dict(zip(("owner", "name", "slices"), entry))
            for entry in self.long_accounts
        ]
        schema = "array<struct<owner: bigint, name: string, slices: int>>"
        skewed_accounts = self.spark.range(0, 1, 1, 1).select(
            F.inline(F.from_json(F.lit(json.dumps(records)), schema))
        )
        joined = rows.join(
            F.broadcast(skewed_accounts),
            F.expr("tenant_id = owner AND nom <=> name"),
            "left",
        )
        return joined.select(
            *rows.columns, F.coalesce("slices", F.lit(1)).alias("slices")
        )


def _salted_bucket_key(salt: Column) -> Column:
    """Concatenate tenant id, salt and name, since bucket pruning only supports a single column."""
    return F.concat_ws("/", "tenant_id", salt, "nom")
