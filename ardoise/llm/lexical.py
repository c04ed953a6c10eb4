"""BM25 keyword search over a corpus, using exact integer arithmetic.

Queries are processed in bounded batches. For each batch, one corpus scan materializes document
lengths and term frequencies for the batch's terms, which Spark aggregates into corpus statistics.
Each task then indexes its documents shard by shard in blocked posting lists (``term_blocks``),
maintaining a running top-k per query across shards. Only these results are shuffled, never the
document text.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ardoise.llm.batches import Batches, build_list_array, split_batches
from ardoise.llm.columns import ascii_lower, text_bytes
from ardoise.llm.leaderboard import TopKAccumulator
from ardoise.llm.term_blocks import TermBlockIndex
from ardoise.llm.terms import SLICE_BYTES, TERM_PATTERN, count_terms, split_terms
from ardoise.llm.workers import PerWorker
from ardoise.operators.core.ranking import top_n_per_key
from ardoise.sources.scratch import materialize, materialize_result

# Approximate per-index limits on query terms and on term-document matrix cells.
_MAX_INDEX_TERMS = 2**13
_MAX_INDEX_CELLS = 2**24
_TERM_COUNTS_SCHEMA = "doc_id long, length long, terms array<long>, counts array<long>"
_HITS_SCHEMA = "query_no long, doc_id long, score long"


class Bm25Params(NamedTuple):
    """BM25 parameters as integers: k1 in tenths and b in percent.

    Let N be the number of documents with at least one term, L their total length in terms, df a
    term's document frequency, and tf its frequency in a document of length n. With ``//`` as floor
    division, the term's contribution to that document's score is::

        w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
        m = 100 - b + b * n * N // L
        w * (10**9 * tf // (1000 * tf + k1 * m))
    """

    k1: int = 20
    b: int = 50


class _QueryGroup(NamedTuple):
    """Queries sharing an index: its terms by descending weight, and each query's term indices."""

    terms: np.ndarray
    weights: np.ndarray
    queries: dict[int, np.ndarray]


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 50,
    *,
    bm25: Bm25Params = Bm25Params(),
    block_size: int = 16,
    wave_terms: int = 2**19,
) -> DataFrame:
    """Return the top ``k`` documents per query: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``queries`` must have ``item_id`` and ``text`` columns. Terms are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. Query terms are deduplicated. Only positive
    scores are returned, and ties are broken by smaller ``doc_id``. A query batch is closed once it
    reaches ``wave_terms`` terms, which bounds the data collected or broadcast.

    Null and empty texts have no terms, and texts are never truncated. Documents with a null id are
    ignored; rows with duplicate ids are counted and ranked separately. Queries with the same
    ``item_id``, including null, are merged. Extra columns are ignored. If either input is empty,
    the result is empty.
    """
    if min(k, block_size, wave_terms) < 1 or bm25.k1 < 0 or not 0 <= bm25.b <= 100:
        raise ValueError(
            "k and the sizes must be positive, k1 not negative and b a percentage"
        )
    terms = F.explode(
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM_PATTERN), 0)
    )
    query_terms_df = (
        queries.select("item_id", terms.alias("term"))
        .groupBy("item_id")
        .agg(F.collect_set("term").alias("terms"))
    )
    texts_df = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_bytes().alias("data")
    )
    id_schema = (
        StructType().add("query_no", "long").add(query_terms_df.schema["item_id"])
    )

    def rank_batch(batch: list[Row]) -> DataFrame:
        hits_df = _search_query_batch(
            texts_df, [query.terms for query in batch], k, bm25, block_size
        )
        top_k_df = top_n_per_key(hits_df, ["query_no"], [F.desc("score"), "doc_id"], k)
        id_table = pa.table(
            [range(len(batch)), [query.item_id for query in batch]], id_schema.names
        )
        item_ids_df = F.broadcast(
            texts_df.sparkSession.createDataFrame(id_table, id_schema)
        )
        return top_k_df.join(item_ids_df, "query_no").selectExpr(
            "item_id", "rank_no AS rank", "doc_id", "score"
        )

    batches = _chunk_by_size(
        ((query, len(query.terms)) for query in query_terms_df.toLocalIterator()),
        wave_terms,
    )
    empty_df = query_terms_df.selectExpr(
        "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
    ).limit(0)
    return reduce(
        DataFrame.union,
        (materialize_result(rank_batch, batch) for batch in batches),
        empty_df,
    )


def _chunk_by_size[T](
    sized_items: Iterable[tuple[T, int]], limit: int
) -> Iterator[list[T]]:
    """Yield chunks of items, closing each chunk once its total size reaches ``limit``."""
    chunk, total = [], 0
    for item, size in sized_items:
        chunk.append(item)
        if (total := total + size) >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _search_query_batch(
    texts_df: DataFrame,
    queries: Sequence[list[str]],
    k: int,
    bm25: Bm25Params,
    block_size: int,
) -> DataFrame:
    spark = texts_df.sparkSession
    term_ids = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    vocabulary = PerWorker(spark, partial(pa.array, list(term_ids), pa.large_string()))
    counts_df = materialize(
        texts_df.mapInArrow(
            partial(_count_query_terms, vocabulary), _TERM_COUNTS_SCHEMA
        )
    )

    num_docs, total_length = counts_df.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    weights = np.zeros(len(term_ids), np.int64)
    for term, doc_freq in (
        counts_df.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        weights[term] = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
        )

    encoded_queries = [
        np.array([term_ids[term] for term in query]) for query in queries
    ]
    groups = PerWorker(spark, partial(group_queries, encoded_queries, weights))
    length_norm_sql = (
        f"(CAST(length AS decimal(19)) * {bm25.b * num_docs}) div {total_length or 1}"
    )
    candidates_df = counts_df.where("size(terms) > 0").withColumn(
        "damping", F.expr(f"{bm25.k1} * ({100 - bm25.b} + {length_norm_sql})")
    )

    def search_partition(batches: Batches) -> Batches:
        return search_shards(groups.get(), k, block_size, batches)

    return candidates_df.mapInArrow(search_partition, _HITS_SCHEMA)


def _count_query_terms(vocabulary: PerWorker[pa.Array], batches: Batches) -> Batches:
    for batch in split_batches(batches, "data", SLICE_BYTES):
        rows, terms = split_terms(batch["data"])
        matches, _ = count_terms(rows, terms, vocabulary.get())
        lists = (
            build_list_array(values, matches.rows, len(batch))
            for values in (matches.terms, matches.counts)
        )
        columns = [batch["doc_id"], np.bincount(rows, minlength=len(batch)), *lists]
        yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])


def group_queries(
    queries: Sequence[np.ndarray], weights: np.ndarray
) -> list[_QueryGroup]:
    """Split queries, given as arrays of term ids, into groups small enough to share one index."""
    groups = []
    for query_nos in _chunk_by_size(enumerate(map(len, queries)), _MAX_INDEX_TERMS):
        terms = np.unique(np.concatenate([queries[query_no] for query_no in query_nos]))
        weight_order = np.argsort(-weights[terms], kind="stable")
        ranks = weight_order.argsort()
        term_indices = {
            query_no: np.sort(ranks[terms.searchsorted(queries[query_no])])
            for query_no in query_nos
        }
        groups.append(
            _QueryGroup(terms[weight_order], weights[terms][weight_order], term_indices)
        )
    return groups


def search_shards(
    groups: list[_QueryGroup], k: int, block_size: int, batches: Batches
) -> Batches:
    """Yield each query's top ``k`` documents within one partition."""
    min_scores = np.ones(1, np.int64)
    accumulators = {
        query_no: TopKAccumulator(min_scores, k)
        for group in groups
        for query_no in group.queries
    }
    for batch in filter(len, batches):
        for group in groups:
            shard_size = max(1, _MAX_INDEX_CELLS // len(group.terms))
            for offset in range(0, len(batch), shard_size):
                index = _build_index(batch.slice(offset, shard_size), group, block_size)
                for query_no, query in group.queries.items():
                    index.search(query, accumulators[query_no])
    query_indices, ids, scores = zip(*(acc.best() for acc in accumulators.values()))
    query_nos = np.repeat(list(accumulators), list(map(len, query_indices)))
    columns = [query_nos, np.concatenate(ids), np.concatenate(scores)]
    yield pa.record_batch(columns, ["query_no", "doc_id", "score"])


def _build_index(
    shard: pa.RecordBatch, group: _QueryGroup, block_size: int
) -> TermBlockIndex:
    term_indices = (
        pc.index_in(shard["terms"].flatten(), pa.array(group.terms))
        .fill_null(-1)
        .to_numpy()
    )
    in_group = term_indices >= 0
    rows = pc.list_parent_indices(shard["terms"]).to_numpy()[in_group]
    counts = shard["counts"].flatten().to_numpy()[in_group]
    impacts = np.zeros((len(group.terms), len(shard)), np.int32)
    damping = shard["damping"].to_numpy()[rows]
    impacts[term_indices[in_group], rows] = 10**9 * counts // (1000 * counts + damping)
    ids = shard["doc_id"].to_numpy()
    return TermBlockIndex(
        ids, impacts, group.weights, list(group.queries.values()), block_size
    )
