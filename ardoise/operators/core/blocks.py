"""Window functions for skewed keys that are too large for one task.

``Window.partitionBy(account)`` sends every row of an account to a single task, and a pharmacy's
walk-in account can be a third of the table. This module splits the rows of a key into *blocks* of
consecutive positions. Row-level operations run within a single block, and state from other blocks
is propagated through pre-aggregated summaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ardoise.operators.core.sizes import fits_broadcast, has_huge_source
from ardoise.settings import get_block_rows
from ardoise.sources.scratch import materialize

BLOCK_COLUMN = "_block"

# ``join_block_aggregates`` spreads a group over at most this many tasks, bounding its slot list.
_NUM_SLOTS = 4096
SLOT_COLUMN = "_slot"

# Maximum block count and samples per block for ``assign_blocks_by_sampling``.
MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 4
# Column metadata key that marks the block column as constant.
_UNSPLIT_METADATA_KEY = "unsplit"


def assign_blocks(
    rows: DataFrame, position: Column | str, stride: float = 1
) -> DataFrame:
    """Add a block id to each row.

    ``position`` is a number that is non-decreasing in row order, and ``stride`` is its approximate
    increment between consecutive rows. If order does not matter, a hash can be used.
    """
    block_span = max(1, int(get_block_rows(rows.sparkSession) * stride))
    return rows.withColumn(
        BLOCK_COLUMN, F.call_function("div", position, F.lit(block_span))
    )


def assign_blocks_by_sampling(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``assign_blocks``, for order columns of unknown distribution, such as ids with gaps.

    Rows are sampled, and every few samples of a key yield a block boundary. Hot keys are thus split
    evenly, other keys stay whole, and no key exceeds ``MAX_BLOCKS`` blocks. The ``order`` columns
    must be non-null numbers or dates. Sampling is eager and takes one pass over them.
    """
    sort_key = F.struct(F.xxhash64(*keys).alias("_key"), *order)
    block_rows = get_block_rows(rows.sparkSession)
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)
    hashed = rows.select(sort_key.alias("place"), F.xxhash64(sort_key).alias("lot"))
    sample = (
        hashed.where(F.pmod("lot", F.lit(block_rows)) < samples_per_block)
        .orderBy("lot")
        .limit(samples_per_block * MAX_BLOCKS - 1)
        .select("place", F.to_json("place"))
    )
    by_key = groupby(sorted(sample.collect()), lambda row: row.place["_key"])
    boundaries = [
        key_json
        for _, group in by_key
        for _, key_json in islice(group, samples_per_block - 1, None, samples_per_block)
    ]
    if not boundaries:
        return _assign_single_block(rows)

    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), ArrayType(hashed.schema["place"].dataType)
    )
    return rows.withColumn(
        BLOCK_COLUMN,
        bisect_rank(sort_key, boundary_array, len(boundaries).bit_length()),
    )


def bisect_rank(value: Column, boundaries: Column, bits: int) -> Column:
    """Count the boundaries <= ``value`` by binary search in a sorted array shorter than ``2**bits``."""

    def bisect(rank: Column, stride: Column) -> Column:
        return rank + F.when(
            F.get(boundaries, rank + stride - 1) <= value, stride
        ).otherwise(0)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(bits))]), F.lit(0), bisect
    )


def materialize_for_scan(rows: DataFrame) -> DataFrame:
    """Materialize expensive rows with assigned blocks if ``scan`` would read them twice."""
    return rows if _is_single_block(rows) else materialize(rows)


def _assign_single_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        BLOCK_COLUMN,
        F.lit(0).alias(BLOCK_COLUMN, metadata={_UNSPLIT_METADATA_KEY: True}),
    )


def _is_single_block(rows: DataFrame) -> bool:
    return _UNSPLIT_METADATA_KEY in rows.schema[BLOCK_COLUMN].metadata


@dataclass(frozen=True)
class Measure:
    """The sum, or the first or last non-null value, from a key's first row to ``frame_end``."""

    value: Column | str
    reducer: Literal["sum", "first", "last"]
    frame_end: int

    def over(self, window: WindowSpec) -> Column:
        """Return the measure as a standard window function."""
        if self.reducer == "sum":
            agg_expr = F.sum(self.value)
        else:
            agg_expr = (F.first if self.reducer == "first" else F.last)(
                self.value, ignorenulls=True
            )
        return agg_expr.over(
            window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        )

    def of_block(self, order: Column) -> Column:
        """Return the aggregate expression that summarizes one block."""
        if self.reducer == "sum":
            return F.sum(self.value)
        agg_fn = F.min_by if self.reducer == "first" else F.max_by
        return agg_fn(self.value, F.when(F.isnotnull(self.value), order))

    def across_blocks(self, summary_col: str) -> "Measure":
        """Return the measure over block summaries that computes each block's carry-in value."""
        return Measure(
            summary_col, self.reducer, self.frame_end if self._spans_key else -1
        )

    def within_block(self, carry_col: str, block_window: WindowSpec) -> Column:
        """Combine a row's block-local result with its block's carry-in value."""
        local_result = self.over(block_window)
        if self._spans_key:
            return F.coalesce(carry_col, local_result)
        if self.reducer == "sum":
            return F.coalesce(local_result, F.lit(0)) + F.coalesce(carry_col, F.lit(0))
        return F.coalesce(local_result, carry_col)

    @property
    def _spans_key(self) -> bool:
        return self.frame_end == Window.unboundedFollowing


def running_sum(value: Column | str) -> Measure:
    """Return the sum of a non-null value up to and including the current row."""
    return Measure(value, "sum", Window.currentRow)


def row_number() -> Measure:
    """Return the 1-based row number within the key."""
    return running_sum(F.lit(1))


def key_sum(value: Column | str) -> Measure:
    """Return the sum over all rows of the key."""
    return Measure(value, "sum", Window.unboundedFollowing)


def key_first(value: Column | str) -> Measure:
    """Return the first non-null value among all rows of the key."""
    return Measure(value, "first", Window.unboundedFollowing)


def key_last(value: Column | str) -> Measure:
    """Return the last non-null value among all rows of the key."""
    return Measure(value, "last", Window.unboundedFollowing)


def previous_non_null(value: Column | str) -> Measure:
    """Return the last non-null value before the current row."""
    return Measure(value, "last", -1)


def forward_fill(value: Column | str) -> Measure:
    """Return the last non-null value up to and including the current row."""
    return Measure(value, "last", Window.currentRow)


def scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, equivalent to a window partitioned by ``keys``.

    The rows must have blocks assigned, non-null keys and no ties in ``order``. They are read
    twice, once just to compute block summaries; see ``materialize_for_scan``.
    """
    if _is_single_block(rows):
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: measure.over(key_window) for name, measure in measures.items()}
        )
    return _scan(rows, keys, order, measures, has_huge_source(rows))


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, Measure],
    huge: bool,
) -> DataFrame:
    block_keys = [*keys, BLOCK_COLUMN]
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    carry_measures = {f"_carried_{name}": measure for name, measure in measures.items()}
    summaries = rows.groupBy(*block_keys).agg(
        *(
            measure.of_block(sort_key).alias(name)
            for name, measure in carry_measures.items()
        )
    )
    cross_block_measures = {
        name: measure.across_blocks(name) for name, measure in carry_measures.items()
    }
    # Most keys fit in one block and need no carry-in, which keeps this side of the join small.
    carry_ins = (
        scan_summaries(
            summaries, keys, huge, **cross_block_measures, _blocks=key_sum(F.lit(1))
        )
        .where("_blocks > 1")
        .drop("_blocks")
    )

    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    results = {
        name: m.within_block(f"_carried_{name}", block_window)
        for name, m in measures.items()
    }
    joined = rows.repartition(*block_keys).join(carry_ins, block_keys, "left")
    return joined.withColumns(results).drop(*carry_measures)


def scan_summaries(
    summaries: DataFrame, keys: Sequence[str], huge: bool, **measures: Measure
) -> DataFrame:
    """Like ``scan``, for a DataFrame with one row per block.

    A key's summaries normally fit easily in one task. For a ``huge`` table they are split into a
    second level of blocks, which at the default block size leaves one row per four billion.
    """
    if not huge:
        key_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
        return summaries.withColumns(
            {name: m.over(key_window) for name, m in measures.items()}
        )
    rows = assign_blocks(
        materialize(summaries).withColumnRenamed(BLOCK_COLUMN, "_inner"), "_inner"
    )
    scanned = _scan(rows, keys, ["_inner"], measures, huge=False)
    return scanned.drop(BLOCK_COLUMN).withColumnRenamed("_inner", BLOCK_COLUMN)


def with_previous_distinct_value(
    rows: DataFrame, keys: Sequence[str], value_col: str, previous_col: str
) -> DataFrame:
    """Return each key's distinct values of ``value_col``, with the next lower in ``previous_col``.

    ``value_col`` must be numeric and non-null.
    """
    blocks = assign_blocks_by_sampling(
        materialize(rows.select(*keys, value_col).distinct()), keys, [value_col]
    )
    return scan(
        blocks, keys, [value_col], **{previous_col: previous_non_null(value_col)}
    ).drop(BLOCK_COLUMN)


def reserve_id_ranges(
    df: DataFrame, keys: Sequence[str], count_col: str, after: int
) -> DataFrame:
    """Add ``id_before``, reserving the ``count_col`` ids that follow it for each row.

    The ranges are contiguous and start at ``after + 1``. ``keys`` must uniquely identify each row.
    """
    block_id = F.pmod(F.xxhash64(*keys), F.lit(_NUM_SLOTS))
    bucketed = (
        _assign_single_block(df)
        if fits_broadcast(df)
        else df.withColumn(BLOCK_COLUMN, block_id)
    )
    cumulative = scan(bucketed, [], keys, id_before=running_sum(count_col))
    return cumulative.withColumn(
        "id_before", F.col("id_before") - F.col(count_col) + after
    ).drop(BLOCK_COLUMN)


def aggregate_blocks(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate rows with assigned blocks by key, recording slots for ``join_block_aggregates``."""
    return rows.groupBy(*keys).agg(
        *aggregates, F.collect_set(F.pmod(BLOCK_COLUMN, _NUM_SLOTS)).alias(SLOT_COLUMN)
    )


def join_block_aggregates(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the output of ``aggregate_blocks`` back to its rows, salting by slot to avoid skew."""
    replicated = aggregated.withColumn(SLOT_COLUMN, F.explode(SLOT_COLUMN))
    salted = rows.withColumn(SLOT_COLUMN, F.pmod(BLOCK_COLUMN, _NUM_SLOTS))
    return salted.join(replicated, [*keys, SLOT_COLUMN], how).drop(SLOT_COLUMN)
