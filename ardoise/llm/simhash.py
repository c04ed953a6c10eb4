"""Near-duplicate detection using SimHash and a generalised pigeonhole search.

The search runs on distinct fingerprints only. Each is indexed by its value in every bit partition
and probes that index following a plan that ``pigeonhole`` derives from statistics over all distinct
fingerprints. Candidate pairs are verified on all 64 bits, so there are no false negatives or false
positives. Each task emits only the edges needed to preserve the connected components.
"""

import re
from collections.abc import Callable
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ardoise.llm import pigeonhole
from ardoise.llm.batches import Batches
from ardoise.llm.columns import KEY_TYPE, document_key, text_bytes
from ardoise.llm.pigeonhole import BITS, PIECE_BITS, ProbePlanner, unpack_bits
from ardoise.operators.core.components import connected_components
from ardoise.operators.core.joins import skew_join
from ardoise.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Matches about 1 MiB of text up to a word boundary, so long texts are tokenized incrementally.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1048576}\S*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles. A text with fewer than ``shingle_words``
    words is treated as a single shingle, and a text with no words hashes to zero.
    """
    bit_counts, num_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
        del words[: len(hashes)]
    if words and not num_shingles:
        return fingerprint(b" ".join(words), len(words))
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view(np.int64)[0]
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint zero and are matched like any other text. Duplicate rows are preserved. Rows with a
    null id are matched too, but a non-null id always takes precedence as the ``component_id``.
    Extra columns are ignored, and empty input produces an empty result.
    """
    grouped_df = _assign_groups(documents, shingle_words, max_distance)
    return grouped_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group of ``find_near_duplicate_groups``."""
    grouped_df = _assign_groups(documents, shingle_words, max_distance)
    leader_keys_df = grouped_df.where("key = leader").select("key").distinct()
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    keyed_df = documents.select(F.struct("*").alias("row"), document_key().alias("key"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).where("copy = 1")
    return deduplicated_df.join(leader_keys_df, "key").select("row.*")


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = 1024
) -> DataFrame:
    """Return ``fingerprint`` and a ``component`` label for each fingerprint that has a match.

    The input must be distinct and cheap to rescan. Index buckets larger than ``bucket_size`` are
    split into sub-buckets, all of which are probed.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    partitions, planner = _plan_probes(fingerprints, max_distance)
    schema = "partition int, value long, fingerprint long"
    probes_df = materialize(
        fingerprints.mapInArrow(partial(_generate_probes, planner), schema)
    )
    index_df = materialize(_build_index(fingerprints, partitions, bucket_size))
    query = F.col("fingerprint")
    # Each matching pair is found from both ends, so keep only one direction.
    matches = F.filter(
        "members",
        lambda other: (other < query)
        & (F.bit_count(other.bitwiseXOR(query)) <= max_distance),
    )
    edges_df = (
        skew_join(
            probes_df,
            index_df,
            ["partition", "value"],
            by=["fingerprint"],
            fan_out=True,
        )
        .select("fingerprint", matches.alias("partners"))
        .where(F.size("partners") > 0)
        .mapInArrow(_filter_spanning_edges, "a long, b long")
    )
    return connected_components(edges_df.withColumn("scope", F.lit(0)), "scope").select(
        F.col("node").cast("long").alias("fingerprint"), "component"
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``leader``)."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")
    texts_df = documents.select(document_key().alias("key"), text_bytes().alias("data"))
    schema = f"key {KEY_TYPE}, fingerprint long"
    hashed_df = materialize(
        texts_df.mapInArrow(partial(_compute_fingerprints, shingle_words), schema)
    )

    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    matched_df = materialize(
        find_hamming_components(distinct_df, max_distance).join(
            distinct_df, "fingerprint"
        )
    )
    groups_df = matched_df.groupBy("component").agg(min_key.alias("leader"))
    assigned_df = skew_join(
        matched_df.drop("key"), groups_df, ["component"], by=["fingerprint"]
    )
    leaders_df = distinct_df.join(assigned_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "key").alias("leader")
    )
    return skew_join(hashed_df, leaders_df, ["fingerprint"], by=["key"])


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        values = [fingerprint(text.as_py(), shingle_words) for text in batch["data"]]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(values, pa.int64())}
        )


def _plan_probes(
    fingerprints: DataFrame, max_distance: int
) -> tuple[list[list[int]], ProbePlanner]:
    total = fingerprints.count()
    cooccurrence = _aggregate_counts(
        fingerprints, (BITS, BITS), lambda bits: bits.T @ bits.astype(np.float64)
    )
    num_partitions = pigeonhole.partition_count(total, max_distance)
    partitions = pigeonhole.group_correlated_bits(cooccurrence, total, num_partitions)
    pieces = [
        piece for bits in partitions for piece in pigeonhole.split_into_pieces(bits)
    ]

    def count_values(bits: np.ndarray) -> np.ndarray:
        values_by_piece = (pigeonhole.piece_values(bits, piece) for piece in pieces)
        return np.array(
            [np.bincount(values, minlength=2**PIECE_BITS) for values in values_by_piece]
        )

    histograms = _aggregate_counts(
        fingerprints, (len(pieces), 2**PIECE_BITS), count_values
    )
    return partitions, ProbePlanner(partitions, histograms, max_distance)


def _aggregate_counts(
    fingerprints: DataFrame,
    shape: tuple[int, int],
    count_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum a fixed-shape count matrix over all fingerprints, aggregating on the executors."""

    def count_partition(batches: Batches) -> Batches:
        matrix = np.zeros(shape, np.int64)
        for batch in batches:
            matrix += count_fn(unpack_bits(batch["fingerprint"].to_numpy())).astype(
                np.int64
            )
        cells = np.flatnonzero(matrix)
        yield pa.record_batch({"cell": cells, "n": matrix.ravel()[cells]})

    counts_df = fingerprints.mapInArrow(count_partition, "cell long, n long")
    totals = counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(shape, np.int64)
    matrix.put(totals["cell"].to_numpy(), totals["n"].to_numpy())
    return matrix


def _generate_probes(planner: ProbePlanner, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        for partition, values, queries in planner.probes(
            batch["fingerprint"].to_numpy()
        ):
            partitions = np.full(len(values), partition, np.int32)
            yield pa.record_batch(
                {"partition": partitions, "value": values, "fingerprint": queries}
            )


def _build_index(
    fingerprints: DataFrame, partitions: list[list[int]], bucket_size: int
) -> DataFrame:
    """Group fingerprints by bit ``partition`` and ``value`` into bounded ``members`` lists."""
    masked = (
        F.col("fingerprint").bitwiseAND(pigeonhole.build_bit_mask(bits))
        for bits in partitions
    )
    entries_df = fingerprints.select(
        "*", F.posexplode(F.array(*masked)).alias("partition", "value")
    )
    bucket_cols = ["partition", "value"]
    oversized_df = materialize(
        entries_df.groupBy(*bucket_cols).count().where(F.col("count") > bucket_size)
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / bucket_size))
    return (
        skew_join(entries_df, oversized_df, bucket_cols, "left", by=["fingerprint"])
        .groupBy(*bucket_cols, salt.alias("part"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .drop("part")
    )


def _filter_spanning_edges(batches: Batches) -> Batches:
    """Reduce each batch's edges to a forest with the same components, using union-find."""
    for batch in batches:
        parents: dict[int, int] = {}
        for source, targets in zip(batch["fingerprint"].to_pylist(), batch["partners"]):
            root, *other_roots = sorted(
                {_find_root(parents, node) for node in (source, *targets.as_py())}
            )
            parents.update(dict.fromkeys(other_roots, root))
        endpoints = (
            pa.array(nodes, pa.int64()) for nodes in (parents.keys(), parents.values())
        )
        yield pa.record_batch(list(endpoints), ["a", "b"])


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
