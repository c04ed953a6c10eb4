"""Table reads and atomic multi-table commits.

Plain Parquet has no transactions, but readers must never see a ledger and its closing balance
partially updated. Writes are therefore append-only: a change adds directories for the new rows and
the keys they replace. Once Spark has written and verified these, one small commit file makes them
all visible. Write cost scales with the change rather than the table, and no files are ever deleted.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ardoise.sources.files import HadoopFileSystem, SequentialJsonLog
from ardoise.sources.layout import BucketedFolder, write_partitioned
from ardoise.sources.pharmacies import ALL_PHARMACIES, Pharmacies
from ardoise.sources.scratch import materialize, new_shared_path
from ardoise.sources.snapshot import DeltaLayer, Snapshot
from ardoise.sources.tables import Table

log = logging.getLogger(__name__)

# Reads slow down once a table has this many layers. Compaction rewrites the whole table, so
# exceeding the threshold only logs a warning.
MANY_CHANGES = 200


class VerificationError(RuntimeError):
    """Raised when the data read back differs from the data written."""


class ConflictError(FileExistsError):
    """Raised when a commit would overwrite another job's concurrent commit."""


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: Table
    rows: DataFrame


class Overwrite(Append):
    """Overwrite the entire table with the given rows."""


class Upsert(Append):
    """Insert rows, replacing existing rows with the same key."""


@dataclass(frozen=True)
class Replace(Append):
    """Delete all rows for the given keys, even keys with no new rows, then insert rows."""

    keys: DataFrame


class _WriteResult(NamedTuple):
    """An output directory and the ``fingerprint`` of the rows written to it."""

    folder: str
    schema: StructType
    row_count: int
    checksum: int


def build_rewrite_change(
    table: Table, rows: DataFrame, tenant_id: int | None
) -> Append:
    """Build the change that rewrites a pharmacy-keyed table, for one pharmacy or for all."""
    if tenant_id is None:
        return Overwrite(table, rows)
    return Replace(
        table, rows, rows.sparkSession.sql("SELECT bigint(?) AS tenant_id", [tenant_id])
    )


def account_filter(tenant_id: int | None, nom: str | None = None) -> Column:
    """Return a predicate on pharmacy and customer name. Both filters are optional."""
    condition = F.lit(True) if tenant_id is None else F.col("tenant_id") == tenant_id
    return condition & (F.col("nom") == nom) if nom else condition


def fingerprint(columns: Iterable[str]) -> list[Column]:
    """Return row count and order-independent checksum aggregates for comparing datasets."""
    checksum = F.coalesce(F.bit_xor(F.xxhash64(*columns)), F.lit(0))
    return [F.count("*").alias("row_count"), checksum.alias("checksum")]


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run a Spark action on each item in a thread pool and return the results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


class Store:
    """The base tables in ``data_dir``, overlaid with the changes committed in ``store_dir``.

    A table starts as ``<data_dir>/<name>.parquet``, which is referenced but never modified. A store
    scoped to ``pharmacies`` reads only their rows and must not modify any others. Optimistic
    concurrency allows one writer per pharmacy: a commit fails if, since the store was opened,
    another job has committed for one of its pharmacies or changed a table that it overwrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        pharmacies: Pharmacies | int | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.pharmacies = Pharmacies.of(pharmacies)
        self._store_dir = store_dir and str(store_dir).rstrip("/")
        self.version, self._layers = 0, {}
        if store_dir:
            self.reopen()

    def reopen(self) -> None:
        """Reload the store at the latest commit from any writer."""
        self.version = self._commits.last()
        self._layers = self._read_commit(self.version)[0] if self.version else {}

    @cached_property
    def root(self) -> str:
        """The directory that changes are written to."""
        path = self._store_dir or new_shared_path(self.spark, "store")
        return HadoopFileSystem(self.spark, path).absolute(path)

    def new_edition(self) -> str:
        """Generate a unique directory name for the next version."""
        return f"{self.version + 1:010d}-{uuid4().hex[:12]}"

    def exists(self, table: Table) -> bool:
        return table.name in self._layers or bool(self._layers_of(table))

    def snapshot(self, table: Table) -> Snapshot:
        """The table as it stands, of all pharmacies. Later commits leave it be."""
        layers = self._layers_of(table)
        if not layers and table.required and not self.exists(table):
            raise FileNotFoundError(f"{self.data_dir} has no table {table.name}")
        return Snapshot(self.spark, table, layers)

    def read(
        self, table: Table, tenant_id: int | None = None, nom: str | None = None
    ) -> DataFrame:
        """Read the ``snapshot`` for the store's pharmacies, optionally for one pharmacy or name."""
        return self.snapshot(table).of(self.pharmacies).of(tenant_id, nom).rows()

    def read_once(
        self,
        table: Table,
        tenant_id: int | None = None,
        nom: str | None = None,
        columns: Sequence[str] = ("*",),
        where: Column | str = "true",
    ) -> DataFrame:
        """Like ``read``, but filter out replaced rows only once, for jobs with multiple passes."""
        rows = self.read(table, tenant_id, nom).where(where).select(*columns)
        has_replacements = any(layer.replaces for layer in self._layers_of(table))
        return materialize(rows) if has_replacements else rows

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        self.commit(Overwrite(table, rows))
        return self.read(table)

    def commit(self, *changes: Append | Callable[[], Append]) -> dict[str, int]:
        """Write, verify and atomically commit the changes. Return the row count written per table.

        A change passed as a callable is evaluated while the others are being written.
        """
        writes = run_concurrently(
            self.spark, partial(self._write_change, self.root), changes
        )
        if len({change.table for change, *_ in writes}) < len(changes):
            raise ValueError("a commit takes one change per table")
        self._verify([result for *_, results in writes for result in results])
        overwritten = [
            change.table.name for change, *_ in writes if isinstance(change, Overwrite)
        ]
        while not self._publish(writes):
            layers, committed_pharmacies = self._read_commit(self.version + 1)
            if committed_pharmacies.overlaps(self.pharmacies):
                raise ConflictError(
                    f"another job has changed these pharmacies in {self.root}"
                )
            if conflicts := [
                name
                for name in overwritten
                if layers.get(name) != self._layers.get(name)
            ]:
                raise ConflictError(
                    f"another job has changed {', '.join(conflicts)} in {self.root}"
                )
            self.version, self._layers = self.version + 1, layers

        row_counts = {
            change.table.name: results[0].row_count for change, _, results in writes
        }
        log.info("committed version %d of %s: %s", self.version, self.root, row_counts)
        if tables_to_compact := [
            name for name in row_counts if len(self._layers[name]) > MANY_CHANGES
        ]:
            log.warning(
                "consider running compact_table on %s", ", ".join(tables_to_compact)
            )
        return row_counts

    def compact(self, table: Table) -> None:
        """Rewrite a table as a single directory sorted by key, independent of ``data_dir``."""
        rows = self.read(table)
        sort_columns = [] if table.by_account else [*table.key, *table.row_id]
        self.commit(
            Overwrite(
                table, rows.repartitionByRange(*sort_columns) if sort_columns else rows
            )
        )

    @property
    def _commits(self) -> SequentialJsonLog:
        return SequentialJsonLog(self.spark, f"{self.root}/_commits")

    def _read_commit(
        self, version: int
    ) -> tuple[dict[str, list[DeltaLayer]], Pharmacies]:
        manifest = self._commits.read(version)
        pharmacies = Pharmacies(*manifest.pop("_pharmacies", ALL_PHARMACIES))
        return {
            name: [DeltaLayer(**layer) for layer in manifest[name]] for name in manifest
        }, pharmacies

    def _publish(
        self, writes: list[tuple[Append, DeltaLayer, list[_WriteResult]]]
    ) -> bool:
        """Try to create the next commit file. Return False if another job created it first."""
        layers = dict(self._layers)
        for change, layer, results in writes:
            prior_layers = (
                [] if isinstance(change, Overwrite) else self._layers_of(change.table)
            )
            is_empty = not any(result.row_count for result in results)
            layers[change.table.name] = (
                prior_layers if is_empty else [*prior_layers, layer]
            )
        manifest = {
            name: [layer._asdict() for layer in table_layers]
            for name, table_layers in layers.items()
        }
        manifest["_pharmacies"] = self.pharmacies
        if created := self._commits.create(self.version + 1, manifest):
            self.version, self._layers = self.version + 1, layers
        return created

    def _layers_of(self, table: Table) -> list[DeltaLayer]:
        if table.name in self._layers:
            return self._layers[table.name]
        path = f"{self.data_dir}/{table.name}.parquet"
        fs = HadoopFileSystem(self.spark, path)
        return [DeltaLayer(fs.absolute(path))] if fs.exists(path) else []

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def _write_change(
        self, root: str, change: Append | Callable[[], Append]
    ) -> tuple[Append, DeltaLayer, list[_WriteResult]]:
        """Write a change and return it with its layer and write results (rows first, then keys)."""
        change = change() if callable(change) else change
        table = change.table
        rows = change.table.conform(change.rows)
        is_overwrite = isinstance(change, Overwrite)
        if is_overwrite and self.pharmacies != ALL_PHARMACIES:
            raise ValueError(
                f"only a job for all pharmacies can overwrite {table.name}"
            )
        layout = (
            ("bucketed" if is_overwrite else "partitioned")
            if table.by_account
            else "plain"
        )
        path = f"{root}/{table.name}/edition={self.new_edition()}"
        results = [self._write(table, rows, path, layout)]
        if isinstance(change, Replace):
            keys = change.keys.select(*table.key)
            results.append(self._write(table, keys, f"{path}-replaces", layout))
        replaced_keys_path = (
            results[-1].folder if isinstance(change, Upsert | Replace) else None
        )
        return change, DeltaLayer(path, replaced_keys_path, layout), results

    def _write(
        self, table: Table, rows: DataFrame, path: str, layout: str
    ) -> _WriteResult:
        observation = Observation()
        observed_df = rows.observe(observation, *fingerprint(rows.columns))
        versioned_df = observed_df.withColumn("_version", F.lit(self.version + 1))
        # Sorting lets reads filtered by pharmacy or account skip unrelated Parquet pages.
        sort_columns = [
            name for name in (*table.key, *table.row_id) if name in rows.columns
        ]
        if layout == "bucketed":
            BucketedFolder.write(table, observed_df, rows, path)
        elif layout == "partitioned":
            write_partitioned(versioned_df, path, sort_columns)
        else:
            (
                versioned_df.sortWithinPartitions(*sort_columns)
                if sort_columns
                else versioned_df
            ).write.parquet(path)
        return _WriteResult(path, rows.schema, **observation.get)

    def _verify(self, results: list[_WriteResult]) -> None:
        """Read back a commit's output and verify row counts and checksums in one aggregation."""
        hashed_dfs = (
            self._scan(result.schema, [result.folder]).selectExpr(
                f"{idx} AS at", "xxhash64(*) AS hash"
            )
            for idx, result in enumerate(results)
        )
        stats_df = (
            reduce(DataFrame.union, hashed_dfs)
            .groupBy("at")
            .agg(F.count("*"), F.bit_xor("hash"))
        )
        actual = {
            idx: (row_count, checksum)
            for idx, row_count, checksum in stats_df.collect()
        }
        for idx, result in enumerate(results):
            if actual.get(idx, (0, 0)) != (result.row_count, result.checksum):
                raise VerificationError(
                    f"{result.folder} differs from what was written"
                )
