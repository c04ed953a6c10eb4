import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ardoise.llm import jobs, zone_maps
from ardoise.llm.hilbert import hilbert_keys
from ardoise.llm.negatives import mine_hard_negatives
from tests.llm.samples import with_colliding_columns
from tests.support import assert_same_table, run_sql

LABELLED_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("label", pa.int32()),
        ("embedding", pa.list_(pa.float64())),
    ]
)


def make_labelled_df(spark, rows):
    records = [dict(zip(LABELLED_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, LABELLED_SCHEMA))


def brute_force_negatives(rows, anchor_ids):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, _, vector in rows
    }
    labels = {vec_id: label for vec_id, label, _ in rows}
    for anchor in anchor_ids:
        dot_products = {
            i: sum(a * b for a, b in zip(quantized[anchor], quantized[i]))
            for i in quantized
        }
        scores = {
            i: min(score, 2**63 - 1) for i, score in dot_products.items() if i != anchor
        }
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            candidates = (i for i in ranked if labels[i] != labels[anchor])
            in_window = [i for i in candidates if low <= 100 * scores[i] <= high]
            for rank, negative in enumerate(in_window[:3], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [bytes(key) for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "extreme, size",
    [
        (127, 1),
        (-128, 1),
        (128, 2),
        (-129, 2),
        (2**15, 4),
        (-(2**31), 4),
        (2**31, 8),
        (-1e300, 8),
    ],
)
def test_serialization_uses_smallest_lossless_dtype(extreme, size):
    vectors = np.array([[0, 1, extreme], [-1, 5, 0]], np.float64)
    serialized = zone_maps._serialize_vectors(vectors)
    assert len(serialized) == size * vectors.size
    assert (zone_maps._deserialize_vectors(serialized, *vectors.shape) == vectors).all()


def test_clustered_vectors_match_brute_force_and_most_blocks_are_pruned(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    # Each cluster has two labels. The anchors come from two of the sixteen clusters.
    centres = np.concatenate([np.eye(8), -np.eye(8)])
    points = centres[np.arange(960) % 16] * rng.uniform(0.5, 1, (960, 1))
    points = np.round(16 * (points + rng.normal(0, 0.02, points.shape))) / 16 + 0.01
    rows = [(i, i % 32, point.tolist()) for i, point in enumerate(points)]
    vectors_df = make_labelled_df(spark, rows)

    scanned_counts = []
    scan_filter = zone_maps.scan_filter
    monkeypatch.setattr(
        zone_maps,
        "scan_filter",
        lambda ids: scanned_counts.append(ids.count()) or scan_filter(ids),
    )
    negatives_df = mine_hard_negatives(
        vectors_df,
        vectors_df.where("vec_id % 16 < 2"),
        block_size=8,
        tile_bytes=80 * 8 * 8,
    )
    expected = sorted(
        brute_force_negatives(rows, [i for i in range(960) if i % 16 < 2])
    )
    assert len(expected) > 1500 and sorted(negatives_df.collect()) == expected
    assert len(scanned_counts) == 2 and max(scanned_counts) < 960 / 8 / 3


def test_heavily_duplicated_vector_does_not_skew_segments(spark, monkeypatch):
    points = np.random.default_rng(2).normal(0, 0.3, (300, 4))
    points[::3] = points[0]
    rows = [(i, i % 4, point.tolist()) for i, point in enumerate(points)]
    vectors_df = make_labelled_df(spark, rows)

    block_dfs = []
    original_search = zone_maps.VectorBlocks.search

    def search_spy(index, *args, **kwargs):
        block_dfs.append(index.blocks)
        return original_search(index, *args, **kwargs)

    monkeypatch.setattr(zone_maps.VectorBlocks, "search", search_spy)
    negatives_df = mine_hard_negatives(
        vectors_df,
        vectors_df.where("vec_id % 5 = 0"),
        block_size=4,
        tile_bytes=25 * 4 * 8,
    )
    assert sorted(negatives_df.collect()) == sorted(
        brute_force_negatives(rows, range(0, 300, 5))
    )
    for blocks_df in block_dfs:
        segments = blocks_df.selectExpr("segment", "size(ids) AS vectors").groupBy(
            "segment"
        )
        assert max(size for _, size in segments.sum("vectors").collect()) < 50
    assert len(block_dfs) == 2


def test_edge_case_vectors_and_score_window_bounds(spark):
    def make_row(vec_id, label, *components):
        return vec_id, label, [component / 256 for component in components]

    valid_rows = [
        make_row(0, 1, 1),
        make_row(1, 1, 100),
        make_row(2, 1, -5),
        make_row(3, 1),
        make_row(4, 2, 0, 7),
    ]
    valid_rows += [
        make_row(10 + i, 2, score) for i, score in enumerate([49, 50, 95, 96])
    ]
    valid_rows += [
        make_row(20, 3, 0, 0, 3e9),
        make_row(21, 3, 0, 0, 4e9),
        make_row(22, 4, 0, 0, 2e9 + 1),
    ]
    invalid_rows = [
        (30, None, [0.3]),
        (31, 2, None),
        (32, 2, [0.3, None]),
        (33, 2, [0.3, math.nan]),
    ]
    invalid_rows += [
        (34, 2, [0.3, math.inf]),
        (None, 2, [0.3]),
        valid_rows[1],
        make_row(12, 2, 60),
    ]
    vectors_df = with_colliding_columns(
        make_labelled_df(spark, valid_rows + invalid_rows)
    )
    actual = sorted(mine_hard_negatives(vectors_df, vectors_df).collect())
    assert actual == sorted(
        brute_force_negatives(valid_rows, [vec_id for vec_id, *_ in valid_rows])
    )
    assert [row[2:] for row in actual if row[:2] == (0, 1)] == [
        (1, 12, 100, 95),
        (2, 11, 100, 50),
    ]


def test_empty_table_and_invalid_score_window(spark):
    empty_df = make_labelled_df(spark, [])
    assert mine_hard_negatives(empty_df, empty_df).collect() == []
    with pytest.raises(ValueError, match="percent"):
        mine_hard_negatives(empty_df, empty_df, percent=(95, 50))


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs.HARD_NEGATIVES_SQL)
    assert len(expected) > 0
    assert_same_table(jobs.hard_negatives(spark, sample_dir).toArrow(), expected)
