import math
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ardoise.llm import jobs
from ardoise.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shard_documents,
    swap_or_not,
    write_shards,
)
from tests.llm.samples import (
    make_documents_df,
    count_shuffles_with_column,
    edge_case_texts,
    get_executed_plan,
    uses_python_workers,
    with_colliding_columns,
)


def assert_exact_shards(rows, num_shards):
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (i % num_shards, i // num_shards) for i in range(len(rows))
    )


def collect_draws(spark, num_samples, *distribution_params):
    sample_col = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in distribution_params), F.xxhash64("id")
    )
    return spark.range(num_samples).select(sample_col).toArrow()[0].to_numpy()


@pytest.mark.parametrize(
    "total, good, draws", [(20, 7, 12), (10, 9, 8), (5, 5, 2), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, good, draws):
    observed = Counter(collect_draws(spark, 20_000, total, good, draws).tolist())
    for successes in range(draws + 1):
        num_combinations = math.comb(good, successes) * math.comb(
            total - good, draws - successes
        )
        expected = 20_000 * num_combinations / math.comb(total, draws)
        assert abs(observed[successes] - expected) <= 4 * math.sqrt(expected)


def test_large_population_samples_have_expected_mean_and_std(spark):
    samples = collect_draws(spark, 400, 4 * 10**10, 10**10, 10**5)
    expected_std = math.sqrt(10**5 * 3 / 16)
    assert abs(samples.mean() - 25_000) < 4 * expected_std / 20
    assert 0.85 < samples.std() / expected_std < 1.15


def test_matrix_has_exact_marginals_and_random_cells(spark):
    sizes_df = spark.range(1, 64).selectExpr("id AS partition", "100 + id AS count")
    rows = (
        sample_communication_matrix(sizes_df, 64, 5, seed=3)
        .orderBy("partition")
        .collect()
    )
    matrix = np.array([row.quota for row in rows])
    assert matrix.sum(axis=1).tolist() == [0, *range(101, 164)]
    assert matrix.sum(axis=0).tolist() == [1664, 1663, 1663, 1663, 1663]
    expected = np.outer(matrix[1:].sum(axis=1), matrix.sum(axis=0)) / matrix.sum()
    chi_square = ((matrix[1:] - expected) ** 2 / expected).sum()
    dof = 62 * 4
    assert abs(chi_square - dof) < 4 * math.sqrt(2 * dof)


def test_result_depends_on_seed_but_not_on_partitioning(spark):
    def collect_assignments(num_partitions, seed):
        ids_df = spark.range(0, 500, 1, num_partitions).toDF("doc_id")
        return sorted(shard_documents(ids_df, 7, seed).collect())

    baseline = collect_assignments(1, 0)
    assert baseline == collect_assignments(5, 0) != collect_assignments(5, 1)
    assert np.abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.2


def test_swap_or_not_generates_uniform_permutations(spark):
    permutation_col = F.transform(
        F.lit([0, 1, 2, 3]).cast("array<long>"),
        lambda position: swap_or_not(position, F.lit(4), F.xxhash64("id"), 48),
    )
    observed = Counter(
        tuple(row[0]) for row in spark.range(9600).select(permutation_col).collect()
    )
    assert set(observed) == set(permutations(range(4)))
    assert all(abs(count - 400) < 4 * 20 for count in observed.values())


def spark_xxhash64(*sized_values):
    """Compute Spark's xxhash64 of integers given as (value, size in bytes) pairs."""
    digest = 42
    for value, size in sized_values:
        digest = xxh64_intdigest(value.to_bytes(size, "little", signed=True), digest)
    return (digest + 2**63) % 2**64 - 2**63


def test_file_sharding_matches_reference_and_shuffles_text_once(strained, tmp_path):
    ids_per_file = [list(range(0, 40)), list(range(40, 41)), list(range(41, 100))]
    for file_index, ids in enumerate(ids_per_file):
        table = pa.table({"doc_id": ids, "text": ["x"] * len(ids)})
        pq.write_table(table, tmp_path / f"{file_index}.parquet", row_group_size=7)
    sharded_df = shard_documents(
        with_colliding_columns(strained.read.parquet(str(tmp_path))), 3, seed=5
    )
    assert count_shuffles_with_column(sharded_df, "text") == 1

    sizes_df = strained.createDataFrame(
        list(enumerate(map(len, ids_per_file))), "partition long, count long"
    )
    quotas = dict(sample_communication_matrix(sizes_df, 4, 3, 5).collect())
    shard_rows = [[], [], []]
    for file_index, ids in enumerate(ids_per_file):
        for round_index in range(48):
            round_key = spark_xxhash64(
                (spark_xxhash64((5, 4), (file_index, 8)), 8), (round_index, 4)
            )
            for i in range(len(ids)):
                j = (round_key - i) % len(ids)
                if i > j and spark_xxhash64((round_key, 8), (i, 8)) < 0:
                    ids[i], ids[j] = ids[j], ids[i]
        for rank, shard in enumerate(np.repeat(range(3), quotas[file_index])):
            sort_key = spark_xxhash64((5, 4), (file_index, 8), (rank, 8))
            shard_rows[shard].append((sort_key % (1024 // 3 + 1), sort_key, ids[rank]))
    assert sorted(sharded_df.select("shard", "slot", "doc_id").collect()) == [
        (shard, slot, row[-1])
        for shard in range(3)
        for slot, row in enumerate(sorted(shard_rows[shard]))
    ]


def test_filtered_file_scan_is_sharded_exactly(spark, sample_dir):
    filtered_df = (
        jobs.read_table(spark, sample_dir, "documents")
        .where("lang = 'fr'")
        .select("doc_id")
    )
    assert_exact_shards(shard_documents(filtered_df, 5).collect(), 5)


def test_edge_case_rows_are_written_in_slot_order(strained, tmp_path):
    write_shards(
        with_colliding_columns(make_documents_df(strained, edge_case_texts())),
        str(tmp_path / "out"),
        shards=4,
    )
    rows = strained.read.parquet(str(tmp_path / "out")).collect()
    assert_exact_shards(rows, 4)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_texts())
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in strained.read.parquet(str(file)).collect()
    ]
    assert slots == [0, 1, 2, 3]


def test_empty_table(spark):
    assert shard_documents(make_documents_df(spark, [])).collect() == []


def test_job_computes_text_checksums_after_the_shuffle(spark, sample_dir):
    plan = get_executed_plan(jobs.shard_manifest(spark, sample_dir))
    # Spark prints plan operators in reverse execution order.
    assert plan.rindex("crc32(") < plan.index("Exchange")


def test_job_lists_every_document_without_python_workers(spark, sample_dir):
    manifest_df = jobs.shard_manifest(spark, sample_dir)
    assert not uses_python_workers(manifest_df)
    rows = manifest_df.collect()
    assert_exact_shards(rows, 16)
    assert {(*row[:4], row.grown_shard) for row in rows} == {
        (
            row.doc_id,
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
            "rows",
            None,
        )
        for row in jobs.read_table(spark, sample_dir, "documents").collect()
    }
