"""Interleave sources in fixed proportions using proportionally fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks. The mix is a sequence of slots holding
one block each. Block j of a source with share w is *released* at slot ``floor(j / w)`` and must be
scheduled before its *deadline* ``ceil((j + 1) / w)``. Each slot takes the released block with the
earliest deadline, so after any number of slots every source is less than one block away from its
target share.

With integer weights, the schedule is periodic and the period is their sum. Only one period is
computed, and each block's slot is derived from it arithmetically. Only built-in Spark functions are
used, and no source is ever collected into a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.llm.deadlines import earliest_deadline_first
from ardoise.llm.ordering import bucket_count, assign_random_order
from ardoise.operators.core.digests import row_hash
from ardoise.operators.core.joins import repartition_for_fan_out, skew_join
from ardoise.sources.scratch import materialize

BLOCK_SIZE = 8
MAX_PERIOD = 16_384

# Chunk size for generating a source's turns (its block indices within one period).
_RUN = 65_536
_ADDED_COLUMNS = (
    "epoch",
    "share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


@dataclass(frozen=True)
class Mixture:
    """Integer target weights per source.

    All unlisted sources, including the null source, share the weight ``others``. ``slots`` is the
    length of the mix in blocks; if unset, the mix continues until every source is exhausted.

    Weights and ``block_size`` are measured in documents, or in units of the ``measure`` column
    (e.g. tokens) if set. A document belongs to the block in which it starts, so with ``measure`` a
    source can be ahead by one extra document. ``epochs`` sets the number of passes over a source,
    which is reshuffled for each pass.
    """

    weights: Mapping[str, int]
    others: int = 0
    slots: int | None = None
    block_size: int = BLOCK_SIZE
    measure: str | None = None
    epochs: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self):
        if not all(
            isinstance(weight, int) and weight >= 0 for weight in self.by_stream
        ):
            raise ValueError("weights must be whole numbers and not negative")
        if not 0 < self.period <= MAX_PERIOD:
            raise ValueError(f"weights must add up to between 1 and {MAX_PERIOD}")
        if self.block_size < 1:
            raise ValueError("block_size must be positive")
        if not all(
            name in self.weights and num_epochs >= 1
            for name, num_epochs in self.epochs.items()
        ):
            raise ValueError(
                "epochs must be positive, and only for sources that have a weight"
            )

    @property
    def by_stream(self) -> list[int]:
        """Weights by stream index: 0 for all unlisted sources, then one per listed source."""
        return [self.others, *self.weights.values()]

    @property
    def period(self) -> int:
        return sum(self.by_stream)


@dataclass(frozen=True)
class SourceQuotas:
    """Block quotas for any number of sources, with null treated as a source of its own.

    ``weights`` has one row per ``source``, whose ``weight`` is the positive number of blocks it
    contributes. ``period`` is the sum of the weights, and the mix is one period long.
    """

    weights: DataFrame
    period: int
    block_size: int = BLOCK_SIZE
    measure: str | None = None

    @property
    def slots(self) -> int:
        return self.period


def build_flattened_mixture(
    documents: DataFrame, block_size: int = BLOCK_SIZE
) -> SourceQuotas:
    """Build quotas that downsample large sources without repeating any document.

    A source larger than the mean source size contributes the geometric mean of its size and that
    mean, rounded up to whole blocks. Every other source contributes all of its documents.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    source_sizes = materialize(documents.groupBy("source").count())
    mean_size = source_sizes.agg(F.avg("count")).first()[0] or 0.0
    target_size = F.least("count", F.sqrt(F.col("count") * mean_size))
    weights = source_sizes.select(
        "source", F.ceil(target_size / block_size).alias("weight")
    )
    return SourceQuotas(
        weights, weights.agg(F.sum("weight")).first()[0] or 0, block_size
    )


def schedule_sources(
    documents: DataFrame, mixture: Mixture | SourceQuotas, seed: int = 0
) -> DataFrame:
    """Assign each document its position in the mix.

    Adds the zero-based ``epoch`` (one row per document and epoch), the source's target ``share``,
    the ``block`` index within the source, the block's ``release``, ``deadline`` and ``slot``, the
    document's ``position``, and ``in_mix``, which is true if the slot falls within the length of
    the mix. Input columns with these names are replaced.

    Deadline ties go to unlisted sources first, then to listed sources in order. With
    ``SourceQuotas``, they go to the null source first, then to the others sorted by name.

    An exhausted source leaves its remaining slots empty, and the others keep their proportions. A
    source with zero weight gets no slots. Text is not read, and a measure that is null or less than
    one counts as one. Null ids and duplicate rows each get their own position, and empty input
    produces an empty result.
    """
    stream, weights = _resolve_streams(documents, mixture)
    passthrough_cols = (
        _quoted_col(name) for name in documents.drop(*_ADDED_COLUMNS).columns
    )
    rows = documents.select(
        F.struct(*passthrough_cols).alias("row"),
        "doc_id",
        stream.alias("stream"),
        _document_size(mixture).alias("units"),
    ).withColumn("epoch", _explode_epochs(mixture))
    num_buckets = bucket_count(documents.count())
    numbered_df = assign_random_order(
        rows, "stream", ["doc_id"], seed, num_buckets, size="units", lap="epoch"
    )

    period = mixture.period
    block_size = mixture.block_size
    blocks = (
        skew_join(numbered_df, weights, ["stream"], "left", by=["number"])
        .withColumn("block", F.expr(f"number div {block_size}"))
        .withColumn("turn", F.col("block") % F.col("weight"))
    )
    period_schedule = materialize(_schedule_period(weights, period))
    if period <= MAX_PERIOD:
        period_schedule = F.broadcast(period_schedule)
    slot = F.expr("block div weight") * period + F.col("offset")
    in_mix = slot.isNotNull() if mixture.slots is None else slot < mixture.slots
    scheduled_df = blocks.join(period_schedule, ["stream", "turn"], "left").select(
        "row",
        "epoch",
        F.coalesce(F.col("weight") / period, F.lit(0.0)).alias("share"),
        "block",
        _release_slot(F.col("block"), F.col("weight"), period).alias("release"),
        _deadline_slot(F.col("block"), F.col("weight"), period).alias("deadline"),
        slot.alias("slot"),
        (slot * block_size + F.col("number") % block_size).alias("position"),
        F.coalesce(in_mix, F.lit(False)).alias("in_mix"),
    )
    return scheduled_df.select("row.*", *_ADDED_COLUMNS)


def mix_sources(
    documents: DataFrame, mixture: Mixture | SourceQuotas, seed: int = 0
) -> DataFrame:
    """Return the documents selected by ``schedule_sources`` in mix order, with columns unchanged.

    Only ids and hashes are scheduled. Text is shuffled twice: for the position join and the sort.
    """
    full_row_hash = row_hash(
        _quoted_col(name).cast("string") for name in documents.columns
    )
    join_keys = {"id_hash": F.xxhash64("doc_id"), "row_hash": full_row_hash}
    key_cols = [column.alias(name) for name, column in join_keys.items()]
    metadata_df = documents.select(
        "doc_id", "source", _document_size(mixture).alias("units"), *key_cols
    )
    scheduled_df = schedule_sources(
        materialize(metadata_df), replace(mixture, measure="units"), seed
    )
    positions = materialize(scheduled_df.where("in_mix").select(*join_keys, "position"))
    # Duplicate rows share a join key, so keep one copy and let it match all of their positions.
    keyed_df = documents.select(*key_cols, F.struct("*").alias("document"))
    deduplicated_df = repartition_for_fan_out(keyed_df, list(join_keys)).dropDuplicates(
        list(join_keys)
    )
    positioned_df = deduplicated_df.join(
        positions.hint("shuffle_hash"), list(join_keys)
    )
    return positioned_df.orderBy("position").select("document.*")


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def _resolve_streams(
    documents: DataFrame, mixture: Mixture | SourceQuotas
) -> tuple[Column, DataFrame]:
    """Return the non-null stream key expression and each ``stream`` with a positive ``weight``."""
    if isinstance(mixture, SourceQuotas):
        # The prefix distinguishes an empty source name from a null source.
        stream = F.coalesce(F.concat(F.lit(":"), "source"), F.lit(""))
        return stream, mixture.weights.select(stream.alias("stream"), "weight")
    source_names = F.array(*map(F.lit, mixture.weights)).cast("array<string>")
    stream = F.coalesce(F.array_position(source_names, F.col("source")), F.lit(0)).cast(
        "int"
    )
    stream_weights = F.posexplode(F.lit(mixture.by_stream).cast("array<long>")).alias(
        "stream", "weight"
    )
    return stream, documents.sparkSession.range(0, 1, 1, 1).select(
        stream_weights
    ).where("weight > 0")


def _document_size(mixture: Mixture | SourceQuotas) -> Column:
    raw_size = _quoted_col(mixture.measure) if mixture.measure else F.lit(1)
    return F.greatest(raw_size.cast("long"), F.lit(1))


def _explode_epochs(mixture: Mixture | SourceQuotas) -> Column:
    if isinstance(mixture, SourceQuotas) or not mixture.epochs:
        return F.lit(0)
    epoch_counts = F.lit(
        [1, *(mixture.epochs.get(name, 1) for name in mixture.weights)]
    )
    return F.explode(F.sequence(F.lit(0), epoch_counts[F.col("stream")] - 1))


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return F.call_function("div", _multiply_without_overflow(block, period), weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return F.call_function(
        "div", _multiply_without_overflow(block + 1, period) + weight - 1, weight
    )


def _multiply_without_overflow(block: Column, period: int) -> Column:
    """Multiply as decimals, since both factors grow with the corpus and could overflow a long."""
    return block.cast("decimal(19)") * period


def _schedule_period(weights: DataFrame, period: int) -> DataFrame:
    """Assign a slot (``offset``) to each ``turn`` of each ``stream``, earliest deadline first."""
    chunk_start = F.col("first")
    turn = F.col("turn")
    weight = F.col("weight")
    chunks = weights.withColumn(
        "first", F.explode(F.sequence(F.lit(0), weight - 1, F.lit(_RUN)))
    )
    turns = repartition_for_fan_out(chunks, ["stream", "first"]).withColumn(
        "turn",
        F.explode(F.sequence(chunk_start, F.least(chunk_start + _RUN, weight) - 1)),
    )
    jobs = turns.select(
        "stream",
        "turn",
        _release_slot(turn, weight, period).alias("release"),
        _deadline_slot(turn, weight, period).alias("deadline"),
    )
    return earliest_deadline_first(jobs, period, tie="stream").select(
        "stream", "turn", "offset"
    )
