"""Property tests checking that pruning and early decisions give the same results as a full scan."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ardoise.llm import lines, zone_maps
from ardoise.llm.leaderboard import TopKAccumulator
from ardoise.llm.term_blocks import TermBlockIndex

# Use narrow value ranges so that ties and scores exactly on a bound are common.
seeds = st.integers(0, 2**32)
sizes = st.integers(1, 6)
property_test_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(seed=seeds, k=sizes, block_size=sizes, shards=sizes)
def test_term_block_pruning_preserves_top_k_across_shards(seed, k, block_size, shards):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(0, 4, (8, 60)) * (rng.random((8, 60)) < rng.random((8, 1)))
    weights = np.sort(rng.integers(0, 4, 8))[::-1]
    ids = rng.permutation(60) - 30
    queries = [np.sort(rng.choice(8, size, replace=False)) for size in (1, 3, 8)]

    accumulators = [TopKAccumulator(np.ones(1, np.int64), k) for _ in queries]
    for shard in np.array_split(np.arange(60), shards):
        index = TermBlockIndex(
            ids[shard], impacts[:, shard], weights, queries, block_size
        )
        for query, accumulator in zip(queries, accumulators):
            index.search(query, accumulator)

    for query, accumulator in zip(queries, accumulators):
        scores = weights[query] @ impacts[query]
        expected = sorted(
            (-score, doc_id) for score, doc_id in zip(scores, ids) if score
        )[:k]
        _, top_ids, top_scores = accumulator.best()
        assert list(zip(-top_scores, top_ids)) == expected


@property_test_settings
@given(seed=seeds, k=sizes, block_size=sizes, width=sizes, same_label=st.booleans())
def test_zone_map_pruning_preserves_top_k_per_score_window(
    seed, k, block_size, width, same_label
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (40, width))
    labels = np.sort(rng.integers(0, 3, 40))
    ids = rng.permutation(40)
    bounds = np.sort(rng.integers(-12, 13, (40, 2, 2)))
    batch = pa.record_batch(
        {
            "vec_id": ids,
            "label": labels,
            "embedding": vectors.astype(float).tolist(),
            "segment": [0] * 40,
            "lows": bounds[:, :, 0].tolist(),
            "highs": bounds[:, :, 1].tolist(),
        }
    )
    layout = zone_maps.BlockLayout(width, 1, block_size, 40)
    anchor_indices = rng.choice(40, 3, False)
    blocks = pa.Table.from_batches(zone_maps._split_into_blocks(layout, iter([batch])))
    anchors = zone_maps.AnchorBatch(
        pa.table(batch.take(anchor_indices)), layout, same_label
    )
    hits = anchors.best(blocks.filter(anchors.must_read(blocks).any(axis=0)), k)

    expected = []
    for anchor in anchor_indices:
        scores = vectors @ vectors[anchor]
        is_candidate = ((labels == labels[anchor]) == same_label) & (ids != ids[anchor])
        for window, (low, high) in enumerate(bounds[anchor]):
            in_window = is_candidate & (low <= scores) & (scores <= high)
            top_k = sorted(zip(-scores[in_window], ids[in_window]))[:k]
            expected += [
                (ids[anchor], window, vec_id, -score) for score, vec_id in top_k
            ]
    assert [tuple(hit.values()) for hit in hits.to_pylist()] == expected


@property_test_settings
@given(seed=seeds, min_documents=sizes, batch_rows=sizes)
def test_range_scan_resolves_only_duplicates_and_defers_boundary_lines(
    seed, min_documents, batch_rows
):
    rng = np.random.default_rng(seed)
    # Rows are (hash, document, line number). The lowest document id sorts first and keeps its lines.
    occurrences = zip(
        rng.geometric(0.3, 90), rng.integers(0, 12, 90), rng.integers(0, 2, 90)
    )
    sorted_rows = sorted(occurrences)
    docs_by_line = defaultdict(set)
    for line, document, _ in sorted_rows:
        docs_by_line[line].add(document)
    canonical_docs = {
        line: min(docs)
        for line, docs in docs_by_line.items()
        if len(docs) >= min_documents
    }
    duplicates = {
        row for row in sorted_rows if canonical_docs.get(row[0], row[1]) != row[1]
    }

    for start, end in pairwise(sorted({0, 90, *rng.integers(0, 90, 3).tolist()})):
        range_rows, rows_by_settled = sorted_rows[start:end], {
            True: set(),
            False: set(),
        }
        columns = [[0] * len(range_rows), *map(list, zip(*range_rows))]
        table = pa.table(columns, ["high", "low", "holder", "line_no"])
        for batch in lines._scan_sorted_range(
            min_documents, iter(table.to_batches(batch_rows))
        ):
            for row in batch.to_pylist():
                rows_by_settled[row["settled"]].add(
                    (row["low"], row["holder"], row["line_no"])
                )
        assert (
            rows_by_settled[True]
            == (duplicates & set(range_rows)) - rows_by_settled[False]
        )
        assert {line for line, _, _ in rows_by_settled[False]} == {
            range_rows[0][0],
            range_rows[-1][0],
        }
        assert len({row[:2] for row in rows_by_settled[False]}) <= 2 * min_documents
