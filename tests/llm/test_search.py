import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ardoise.llm import jobs
from ardoise.llm.search import VerticalBlock, split_into_bands, top_k_inner_product
from ardoise.llm.vectors import INT64_INFO, quantize_embeddings
from tests.llm.samples import with_colliding_columns
from tests.support import assert_same_table, run_sql


def make_embeddings_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def brute_force_top_k(rows, query_ids, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in query_ids:
        scores = (
            (-sum(a * b for a, b in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, max(min(-score, 2**63 - 1), -(2**63))


def test_matches_brute_force_across_tiles_with_many_ties(spark):
    rng = np.random.default_rng(1)
    distinct_vectors = rng.integers(-2, 3, (60, 40)) / 256
    rows = [(i, distinct_vectors[rng.integers(60)].tolist()) for i in range(200)]
    vectors_df = make_embeddings_df(spark, rows)
    result_df = top_k_inner_product(
        vectors_df, vectors_df.where("vec_id % 7 = 0"), tile_bytes=20 * 40 * 8
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(rows, range(0, 200, 7), 5)
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.3]),
        (2, [1e9, 1 / 256]),
        (3, [1e9, 2 / 256]),
        (4, []),
        (5, [-0.1] * 20),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = with_colliding_columns(
        make_embeddings_df(
            spark, valid_rows + invalid_rows + [valid_rows[0], (1, [0.1])]
        )
    )
    result_df = top_k_inner_product(vectors_df, vectors_df)
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(valid_rows, range(1, 6), 5)
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert top_k_inner_product(empty_df, single_row_df).collect() == []
    assert top_k_inner_product(single_row_df, empty_df).collect() == []


def test_pruning_skips_products_and_improves_with_initial_lower_bounds(data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")["embedding"]
    quantized = quantize_embeddings(embeddings, 64, 256)
    ids = np.arange(len(quantized))
    banded = split_into_bands(quantized)
    scores = np.where(ids[::50, None] == ids, -np.inf, quantized[::50] @ quantized.T)
    expected = np.sort(scores)[:, :-6:-1].astype(np.int64)

    computed_fractions = []
    for lower_bounds in (np.full(len(scores), INT64_INFO.min), expected[:, -1]):
        block = VerticalBlock(ids, banded)
        matches = block.best(ids[::50], banded[::50], 5, lower_bounds)
        assert [score for *_, score in matches] == expected.ravel().tolist()
        computed_fractions.append(block.products / (scores.size * 64))
    assert computed_fractions[1] < computed_fractions[0] < 0.8


@pytest.mark.parametrize("decay", [1, 0.9, 0.5, 0])
@pytest.mark.parametrize(
    "candidates, k", [(0, 5), (3, 5), (6, 5), (700, 1), (700, 5), (700, 300)]
)
def test_block_matches_brute_force_regardless_of_pruning_depth(decay, candidates, k):
    vectors = np.random.default_rng(3).normal(size=(700, 64)) * decay ** np.arange(64)
    vectors[::3] = vectors[0]
    vectors[1] = 0
    ids = np.arange(700)
    quantized = np.floor(256 * vectors)
    banded = split_into_bands(quantized)
    block = VerticalBlock(ids[:candidates], banded[:candidates])
    assert list(block.best(ids[:40], banded[:40], k, np.full(40, INT64_INFO.min))) == [
        (query_id, neighbour_id, scores[neighbour_id])
        for query_id, scores in enumerate(quantized[:40] @ quantized[:candidates].T)
        for neighbour_id in [
            i for i in np.argsort(-scores, kind="stable") if i != query_id
        ][:k]
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs.NEAREST_VECTORS_SQL)
    assert_same_table(jobs.nearest_vectors(spark, sample_dir).toArrow(), expected)
