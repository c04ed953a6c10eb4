"""Snapshot reads of a table as of a single commit."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.operators.core.joins import skew_join, prefilter_rows
from ardoise.operators.core.sizes import estimate_size_bytes, fits_broadcast
from ardoise.sources import layout
from ardoise.sources.layout import PHARMACY_BUCKET, BucketedFolder
from ardoise.sources.pharmacies import ALL_PHARMACIES, Pharmacies
from ardoise.sources.tables import Table

# Compaction is worthwhile once the delta layers reach this fraction of the base layer's size.
_COMPACTION_RATIO = 0.25


class DeltaLayer(NamedTuple):
    """A stored change: a directory of rows and, optionally, one of the keys it replaces."""

    rows: str
    replaces: str | None = None
    form: Literal["plain", "partitioned", "bucketed"] = "plain"


@dataclass(frozen=True)
class Snapshot:
    """A table's layers and the filters to apply when reading them."""

    spark: SparkSession
    table: Table
    layers: Sequence[DeltaLayer]
    pharmacies: tuple[Pharmacies, ...] = ()
    nom: str | None = None
    tenants: DataFrame | None = None
    keys: DataFrame | None = None

    def of(
        self, pharmacies: Pharmacies | int | None, nom: str | None = None
    ) -> "Snapshot":
        """Return a snapshot filtered by pharmacy and customer name. Both filters are optional."""
        filters = {*self.pharmacies, Pharmacies.of(pharmacies)} - {ALL_PHARMACIES}
        return replace(self, pharmacies=tuple(filters), nom=nom or self.nom)

    def near(self, tenants: DataFrame | None) -> "Snapshot":
        """Prune partitions by the ``tenant_id``s in ``tenants``. Other tenants' rows may remain."""
        return replace(self, tenants=tenants)

    def rows(self, without: DataFrame | None = None) -> DataFrame:
        """Return the rows not replaced by a later layer, excluding any keys in ``without``."""
        table, layers = self.table, self.layers
        if not layers:
            return table.empty(self.spark)
        # Only layers before the last replacement can contain superseded rows.
        cutoff = max(
            (idx for idx, layer in enumerate(layers) if layer.replaces), default=0
        )
        cutoff = cutoff if without is None else len(layers)
        replaced_keys = self._replaced_keys(without) if cutoff else None

        if layers[0].form == "bucketed" and (cutoff or self.nom):
            resolved_dfs, unresolved_dfs = [self._from_buckets(replaced_keys)], []
        else:
            # The base layer may come from another store, whose version numbers do not apply here.
            base_dfs = [self._scan(layers[:1]).withColumn("_version", F.lit(0))]
            resolved_dfs, unresolved_dfs = ([], base_dfs) if cutoff else (base_dfs, [])
        if middle_layers := layers[1:cutoff]:
            unresolved_dfs.append(self._scan(middle_layers))
        if latest_layers := layers[max(cutoff, 1) :]:
            resolved_dfs.append(self._scan(latest_layers))
        if unresolved_dfs:
            resolved_dfs.append(
                self._surviving(reduce(DataFrame.union, unresolved_dfs), replaced_keys)
            )
        return reduce(
            DataFrame.union, (df.select(table.columns) for df in resolved_dfs)
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching materialized ``keys``, which may be a subset of the key columns.

        Rows and replaced keys are both prefiltered during the scan, so the shuffle scales with the
        number of ``keys`` rather than the table's size or history. Null keys never match.
        """
        table = self.table
        if not set(keys.columns) <= set(table.key):
            raise ValueError(
                f"{table.name} is looked up by {table.key}, not by {keys.columns}"
            )
        # A Bloom filter hashes equal values of different types differently.
        key_types = {name: table.fields[name].dataType for name in keys.columns}
        keys = keys.select(
            [F.col(name).try_cast(data_type) for name, data_type in key_types.items()]
        )
        matched_df = replace(self, keys=keys).rows()
        if not fits_broadcast(keys):
            matched_df = skew_join(
                matched_df, keys, keys.columns, "left_semi", by=table.key + table.row_id
            )
        return matched_df.select(table.columns)

    def missing_columns(self) -> list[str]:
        """Return the declared columns missing from the latest layer. The next write adds them."""
        if not self.layers or self.layers[-1].form != "plain":
            return []
        stored_columns = self.spark.read.parquet(self.layers[-1].rows).columns
        return [name for name in self.table.columns if name not in stored_columns]

    def is_outgrown_by(self, new_rows: DataFrame) -> bool:
        """Check whether the deltas plus materialized ``new_rows`` reach the compaction threshold."""
        base_bytes, delta_bytes = (
            estimate_size_bytes(self._scan(layers)) if layers else 0
            for layers in (self.layers[:1], self.layers[1:])
        )
        return (
            delta_bytes + estimate_size_bytes(new_rows)
            >= _COMPACTION_RATIO * base_bytes
        )

    def _scan(
        self, layers: Sequence[DeltaLayer], columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read and filter the given layers, including the ``_version`` that wrote each row."""
        scans = []
        for is_plain, layer_group in groupby(
            layers, lambda layer: layer.form == "plain"
        ):
            paths = [layer.rows for layer in layer_group]
            schema = f"{self.table.schema}, _version int"
            reader = self.spark.read.schema(schema)
            if not is_plain:
                reader.schema(f"{schema}, {PHARMACY_BUCKET} int")
                reader.option("basePath", paths[0].rpartition("/")[0])
            df = self._narrowed(reader.parquet(*paths), columns or self.table.columns)
            scans.append(df.select(*(columns or self.table.columns), "_version"))
        return reduce(DataFrame.union, scans)

    def _narrowed(self, df: DataFrame, populated_columns: Sequence[str]) -> DataFrame:
        is_partitioned = PHARMACY_BUCKET in df.columns
        for pharmacy_filter in (
            self.pharmacies if "tenant_id" in populated_columns else ()
        ):
            df = df.where(pharmacy_filter.condition())
            if is_partitioned and not pharmacy_filter.modulus:
                df = layout.prune_tenant_partitions(df, pharmacy_filter.ids)
        if self.nom and "nom" in populated_columns:
            df = df.where(F.col("nom") == self.nom)
        if is_partitioned and self.tenants is not None:
            df = layout.prune_tenant_partitions_dynamically(df, self.tenants)
        return df if self.keys is None else prefilter_rows(df, self.keys)

    def _replaced_keys(self, without: DataFrame | None) -> DataFrame:
        """Return each key replaced after the base layer, with the latest version to replace it."""
        key = self.table.key
        keys = (
            []
            if without is None
            else [without.select(*key, F.lit(2**31 - 1).alias("_version"))]
        )
        delta_layers = self.layers[1:]
        if key_layers := [
            layer._replace(rows=layer.replaces)
            for layer in delta_layers
            if layer.replaces
        ]:
            keys.append(self._scan(key_layers, key))
        latest_version = F.max("_version").alias("_replaced_in")
        return reduce(DataFrame.union, keys).groupBy(*key).agg(latest_version)

    def _from_buckets(self, replaced_keys: DataFrame | None) -> DataFrame:
        folder = BucketedFolder.open(self.spark, self.table, self.layers[0].rows)
        df = self._narrowed(folder.scan(), self.table.columns)
        for ids, modulus in self.pharmacies:
            if self.nom and len(ids) == 1 and not modulus:
                df = folder.of_account(df, ids[0], self.nom)
        return (
            df
            if replaced_keys is None
            else folder.without(df, replaced_keys.drop("_replaced_in"))
        )

    def _surviving(self, df: DataFrame, replaced_keys: DataFrame) -> DataFrame:
        join_keys = list(self.table.key)
        if self.table.by_account:
            # Product lines may have a null name. Joining on a struct makes the join null-safe.
            join_keys, account = ["_account"], F.struct(*join_keys).alias("_account")
            df = df.select("*", account)
            replaced_keys = replaced_keys.select(account, "_replaced_in")
        if self.table.row_id:
            df = skew_join(df, replaced_keys, join_keys, "left", by=self.table.row_id)
        else:
            df = df.join(replaced_keys, join_keys, "left")
        return df.where("_replaced_in IS NULL OR _version >= _replaced_in")
