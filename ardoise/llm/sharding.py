"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

If rows were randomly permuted and split into shards, the row counts sent from each partition to
each shard would follow the multivariate hypergeometric distribution. That matrix is therefore
sampled first. Each partition then permutes its own rows and sends the sampled count to each shard,
and each shard permutes the rows it receives. Every permutation of the rows is equally likely.

Partitions here are logical, because Spark's physical partitions vary with the cluster. When the
input consists of complete Parquet files, each file is a partition and its rows are permuted in
place by a keyed bijection of their row indices, so the texts are shuffled only once. Any other
input is hash-partitioned by id, which requires a second shuffle. All randomness comes from seeded
hashes, so results are deterministic across retries and cluster sizes. Only built-in Spark functions
are used, including for sampling the matrix.
"""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ardoise.llm.columns import let
from ardoise.llm.ordering import bucket_count, assign_random_order
from ardoise.operators.core.joins import repartition_for_fan_out
from ardoise.sources.scratch import materialize

# File-based partitioning broadcasts the matrix. Above this many cells, use hash partitioning.
_MAX_CELLS = 2**24
# Each shard permutes its rows in buckets of roughly this many on-disk bytes.
_BUCKET_BYTES = 2**24
# Swap-or-not approximates a random permutation after about this many rounds per bit of domain size.
_ROUNDS_PER_BIT = 6
# Sampling considers outcomes within this multiple of sqrt(sample size) of the mean. By Hoeffding's
# inequality, the outcomes outside that range have a total probability below 1e-21.
_REACH = 5
# Repartition the tree nodes after this many levels; their number doubles at each level.
_LEVELS_PER_STAGE = 5


class _PermutedRows(NamedTuple):
    """Each ``row`` with its ``partition`` and a random zero-based ``rank`` in that partition."""

    rows: DataFrame
    # The row ``count`` of each non-empty ``partition``, and a power of two above every partition id.
    sizes: DataFrame
    partitions: int
    stored_bytes: int = 0


def shard_documents(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    Shard sizes differ by at most one row, with the larger shards first. Text content is not
    inspected, so null, empty, very long and duplicate texts are distributed like any others. Rows
    with null ids and duplicate rows each get their own slot. Existing ``shard`` and ``slot`` columns
    are replaced, and empty input gives empty output.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}")
    input_df = documents.drop("shard", "slot")
    permuted = _permute_within_files(
        input_df, _MAX_CELLS // shards, seed
    ) or _permute_by_hash(input_df, seed)
    matrix = sample_communication_matrix(
        permuted.sizes, permuted.partitions, shards, seed
    )
    shard_boundaries = materialize(
        matrix.select("partition", _cumulative_sums("quota").alias("ends"))
    )
    if permuted.partitions * shards <= _MAX_CELLS:
        shard_boundaries = F.broadcast(shard_boundaries)

    shard = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    sharded = (
        permuted.rows.join(shard_boundaries, "partition")
        .withColumn("shard", shard)
        .drop("ends")
    )
    n_buckets = max(
        4 * bucket_count(documents.count()), permuted.stored_bytes // _BUCKET_BYTES
    )
    shuffled = assign_random_order(
        sharded, "shard", ["partition", "rank"], seed, n_buckets // shards + 1
    )
    return shuffled.select("row.*", "shard", F.col("number").alias("slot"))


def _permute_within_files(
    documents: DataFrame, max_files: int, seed: int
) -> _PermutedRows | None:
    """Permute the rows within each source file.

    Return None unless the input has file metadata, contains every row of its files exactly once,
    and needs at most ``max_files`` partitions.
    """
    try:
        file_metadata = documents.metadataColumn("_metadata")
        rows = documents.select(
            F.struct("*").alias("row"),
            F.xxhash64(file_metadata["file_path"]).alias("file"),
            *(
                file_metadata[name].alias(name)
                for name in ("file_name", "file_size", "row_index")
            ),
        )
    except AnalysisException:
        return None
    file_stats = materialize(
        rows.groupBy("file", "file_name", "file_size").agg(
            F.count("*").alias("count"),
            F.count_distinct("row_index").alias("distinct"),
            F.max("row_index").alias("last"),
        )
    )
    n_files, all_files_complete, max_file_rows, stored_bytes = file_stats.selectExpr(
        "count(*)",
        "every(count = distinct AND count = last + 1)",
        "max(count)",
        "sum(file_size)",
    ).first()
    n_partitions = 1 << (n_files - 1).bit_length()
    if not all_files_complete or n_partitions > max_files:
        return None

    file_index = F.row_number().over(Window.orderBy("file_name", "file")) - 1
    sizes = materialize(
        file_stats.select("file", "count", file_index.cast("long").alias("partition"))
    )
    key = F.xxhash64(F.lit(seed), "partition")
    rounds = _ROUNDS_PER_BIT * max(max_file_rows.bit_length(), 8)
    rank = swap_or_not(F.col("row_index"), F.col("count"), key, rounds)
    # Wrap the expensive expression in a generator so the optimizer does not inline it at every use.
    exploded_rank = F.explode_outer(F.array(rank))
    ranked = rows.join(F.broadcast(sizes), "file").withColumn("rank", exploded_rank)
    return _PermutedRows(
        ranked.select("row", "partition", "rank"), sizes, n_partitions, stored_bytes
    )


def _permute_by_hash(documents: DataFrame, seed: int) -> _PermutedRows:
    n_partitions = bucket_count(documents.count())
    partition = F.pmod(F.xxhash64("doc_id"), F.lit(n_partitions)).alias("partition")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", partition)
    random_order = Window.partitionBy("partition").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    ranked = rows.select(
        "row", "partition", (F.row_number().over(random_order) - 1).alias("rank")
    )
    return _PermutedRows(ranked, rows.groupBy("partition").count(), n_partitions)


def swap_or_not(index: Column, size: Column, key: Column, rounds: int) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``size`` elements, keyed by ``key``.

    Implements the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each round pairs up the
    indices around a random pivot, and one pseudorandom bit per pair decides whether to swap.
    """

    def apply_round(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, size) - position, size)
        return F.when(
            F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    round_keys = F.transform(
        F.lit(list(range(rounds))), lambda round_index: F.xxhash64(key, round_index)
    )
    return F.aggregate(round_keys, index, apply_round)


def write_shards(
    documents: DataFrame, path: str, shards: int = 16, seed: int = 0
) -> None:
    """Write Parquet to a new directory, partitioned by shard, with files and rows in slot order."""
    sharded = shard_documents(documents, shards, seed).orderBy("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    sizes: DataFrame, n_partitions: int, shards: int, seed: int
) -> DataFrame:
    """Sample the ``quota`` of each ``partition``: the number of rows it sends to each shard.

    ``sizes`` holds the row ``count`` of each non-empty ``partition``, and ``n_partitions`` must be a
    power of two. Sampling descends a binary tree whose root holds all partitions and the shard
    sizes. Each node samples how much of its quota goes to its left child, so the nodes of a level
    are sampled in parallel.
    """
    collected_sizes = (
        sizes.sparkSession.range(n_partitions)
        .toDF("partition")
        .join(sizes, "partition", "left")
        .fillna(0)
        .selectExpr(
            "collect_list(struct(partition, count)) AS all", "sum(count) AS total"
        )
    )
    shard_sizes = F.transform(
        F.sequence(F.lit(1), F.lit(shards)),
        lambda shard: F.call_function(
            "div", F.col("total") + shards - shard, F.lit(shards)
        ),
    )
    nodes = collected_sizes.select(
        _node_struct(
            F.lit(1).cast("long"), F.sort_array("all")["count"], shard_sizes
        ).alias("root")
    ).select("root.*")
    children = _split_node(seed)
    for level in range(1, n_partitions.bit_length()):
        nodes = nodes.select(F.inline_outer(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = repartition_for_fan_out(nodes, ["node"])
    return nodes.select((F.col("node") - n_partitions).alias("partition"), "quota")


def _split_node(seed: int) -> Column:
    """Return an array of the node's two children, with its quota split randomly between them."""
    half = F.shiftright(F.size("sizes"), 1)
    left_sizes = F.slice("sizes", 1, half)
    right_sizes = F.slice("sizes", half + 1, half)

    def sample_next_shard(urn: Column, shard_quota: Column) -> Column:
        total = urn["total"]
        draws = urn["draws"]
        samples = urn["drawn"]
        noise_seed = F.xxhash64(F.lit(seed), "node", F.size(samples))
        return let(
            sample_hypergeometric(total, shard_quota, draws, noise_seed),
            lambda hits: _urn_struct(
                total - shard_quota, draws - hits, F.concat(samples, F.array(hits))
            ),
        )

    def build_children(left_quota: Column) -> Column:
        right_quota = F.zip_with(
            "quota", left_quota, lambda parent, left: parent - left
        )
        left_id = F.col("node") * 2
        return F.array(
            _node_struct(left_id, left_sizes, left_quota),
            _node_struct(left_id + 1, right_sizes, right_quota),
        )

    initial_urn = _urn_struct(
        _array_sum("quota"), _array_sum(left_sizes), F.array().cast("array<long>")
    )
    return let(
        F.aggregate("quota", initial_urn, sample_next_shard)["drawn"], build_children
    )


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, noise_seed: Column
) -> Column:
    """Sample the number of hits in ``draws`` draws without replacement.

    The population has ``total`` items, of which ``successes`` count as hits. Uses the Gumbel-max
    trick: each outcome's log-probability is derived from the previous one, and the outcome with the
    highest value after adding Gumbel noise is returned. ``noise_seed`` is a hash seeding the noise.
    """
    mean = F.floor(draws.cast("double") * successes / F.greatest(total, F.lit(1)))
    max_deviation = F.ceil(_REACH * F.sqrt(F.least(successes, draws))) + 1
    low = F.greatest(mean - max_deviation, draws + successes - total, F.lit(0))
    high = F.least(mean + max_deviation, successes, draws)

    def update_state(state: Column, hits: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(noise_seed, hits), 12) + 0.5
        ) / 2.0**52
        candidate = F.struct(
            (state["weight"] - F.log(-F.log(uniform))).alias("key"), hits.alias("hits")
        )
        pmf_ratio = (
            (successes - hits)
            / (hits + 1)
            * (draws - hits)
            / (total - successes - draws + hits + 1)
        )
        log_weight = state["weight"] + F.log(pmf_ratio)
        return F.struct(
            log_weight.alias("weight"),
            F.greatest(state["best"], candidate).alias("best"),
        )

    null_candidate = F.lit(None).cast("struct<key: double, hits: long>")
    initial_state = F.struct(F.lit(0.0).alias("weight"), null_candidate.alias("best"))
    return F.aggregate(F.sequence(low, high), initial_state, update_state)["best"][
        "hits"
    ]


def _node_struct(node_id: Column, sizes: Column, quota: Column) -> Column:
    return F.struct(node_id.alias("node"), sizes.alias("sizes"), quota.alias("quota"))


def _urn_struct(total: Column, draws: Column, samples: Column) -> Column:
    return F.struct(total.alias("total"), draws.alias("draws"), samples.alias("drawn"))


def _array_sum(counts: Column | str) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _cumulative_sums(counts: str) -> Column:
    def append_running_total(totals: Column, count: Column) -> Column:
        previous_total = F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0))
        return F.concat(totals, F.array(previous_total + count))

    return F.aggregate(counts, F.array().cast("array<long>"), append_running_total)
