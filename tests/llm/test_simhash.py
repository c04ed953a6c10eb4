import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ardoise.llm import jobs, pigeonhole
from ardoise.llm.pigeonhole import (
    ProbePlanner,
    unpack_bits,
    piece_values,
    split_into_pieces,
)
from ardoise.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_components,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    make_documents_df,
    edge_case_texts,
    get_executed_plan,
    make_prose,
    with_colliding_columns,
)
from tests.support import session_with


def reference_simhash(text) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints: np.ndarray, max_distance=3) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component, using all pairs."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels
    return labels


def skewed_fingerprints() -> np.ndarray:
    """Generate fingerprint chains that flip 1-5 bits per step; half start with the same low 16 bits."""
    rng = np.random.default_rng(1)
    fingerprints = set()
    for chain in range(120):
        value = int(rng.integers(2**64, dtype=np.uint64)) | 0xFFFF * (chain % 2)
        for _ in range(8):
            fingerprints.add(value)
            value ^= sum(
                1 << int(bit) for bit in rng.choice(64, rng.integers(1, 6), False)
            )
    return np.array(sorted(fingerprints), np.uint64)


def test_multi_chunk_text_fingerprint_matches_reference():
    text = "A" + " " * 2**21 + make_prose(1, 40) + " " + "b" * 2**20 + " c d"
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("partitions, distance", [(2, 3), (3, 3), (4, 3), (5, 5)])
def test_components_match_brute_force(
    strained, spark, monkeypatch, partitions, distance
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    values = skewed_fingerprints()
    session = strained if partitions == 4 else spark
    df = session.createDataFrame(pa.table({"fingerprint": values.view(np.int64)}))
    label_by_fingerprint = dict(
        find_hamming_components(df, distance, bucket_size=4).collect()
    )
    labels = [
        label_by_fingerprint.get(value, value)
        for value in values.view(np.int64).tolist()
    ]
    assert [labels.index(label) for label in labels] == brute_force_components(
        values, distance
    ).tolist()


def test_correlated_bits_are_grouped_and_thresholds_minimize_cost():
    values = skewed_fingerprints().view(np.int64)
    bits = unpack_bits(values)
    partitions = pigeonhole.group_correlated_bits(
        bits.T @ bits.astype(int), len(values), 4
    )
    assert sorted(partitions[0]) == list(range(16))

    pieces = [
        piece for partition in partitions for piece in split_into_pieces(partition)
    ]
    counts = [
        10 * np.bincount(piece_values(bits, piece), minlength=2**16) for piece in pieces
    ]
    planner = ProbePlanner(partitions, np.array(counts), 3)
    thresholds = planner.thresholds(values)
    assert (thresholds.sum(axis=0) == 3 - 4 + 1).all()
    assert (thresholds[0, values & 0xFFFF == 0xFFFF] == -1).all()

    costs = [planner._costs(i, bits) for i in range(4)]
    indices = np.arange(len(values))
    planned_cost = sum(
        cost[threshold + 1, indices] for cost, threshold in zip(costs, thresholds)
    )
    allocations = (units for units in product(range(5), repeat=4) if sum(units) == 4)
    min_cost = np.min(
        [sum(cost[u] for cost, u in zip(costs, units)) for units in allocations], axis=0
    )
    assert np.allclose(planned_cost, min_cost)


def test_larger_corpora_get_wider_partitions():
    assert [pigeonhole.partition_count(n, 3) for n in (10**5, 10**7, 10**10)] == [
        4,
        3,
        2,
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    texts = [
        *edge_case_texts(),
        (10, make_prose(1).upper().replace("É", "é")),
        (11, "two\twords"),
    ]
    df = with_colliding_columns(make_documents_df(spark, texts))
    expected_component_ids = {None: 10, 2: 1, 3: 1, 11: 5}
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(df).collect()
    ) == Counter(
        (i, reference_simhash(text), expected_component_ids.get(i, i))
        for i, text in texts
    )

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -8,
        1,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        2**62,
    ]


def test_deduplication_shuffles_text_once(spark, sample_dir):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(
        jobs.read_table(session, sample_dir, "documents")
    )
    plan_above_scan = get_executed_plan(deduplicated_df).partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = sorted(jobs.read_table(spark, sample_dir, "documents").collect())
    values = [reference_simhash(row.text) for row in rows]
    root_indices = brute_force_components(np.array(values, np.uint64))
    assert sorted(jobs.near_duplicates(spark, sample_dir).collect()) == [
        (row.doc_id, f"{value:016x}", rows[root_index].doc_id)
        for row, value, root_index in zip(rows, values, root_indices)
    ]
