import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ardoise.llm import deadlines, jobs, mixing
from ardoise.llm.mixing import (
    Mixture,
    build_flattened_mixture,
    mix_sources,
    schedule_sources,
)
from tests.llm.samples import (
    make_documents_df,
    count_shuffles_with_column,
    edge_case_texts,
    uses_python_workers,
    with_colliding_columns,
)


def make_corpus_df(spark, **sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(i, "") for i in range(len(sources))], sources.__getitem__
    )


@pytest.mark.parametrize(
    "weights",
    [dict(a=1, b=1), dict(a=11, b=1, c=1, d=1, e=1), dict(a=13, b=7, c=5, d=2)],
)
def test_schedule_is_earliest_deadline_first_with_lag_under_one_block(spark, weights):
    df = make_corpus_df(spark, **{name: 6 * weight for name, weight in weights.items()})
    scheduled_df = schedule_sources(df, Mixture(weights, block_size=2))
    rows = scheduled_df.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))

    blocks, block_counts = rows[::2], Counter()
    for slot, block in enumerate(blocks):
        assert block.release <= slot == block.slot < block.deadline
        assert block.deadline == min(
            b.deadline for b in blocks[slot:] if b.release <= slot
        )
        assert block.block == block_counts[block.source]
        block_counts[block.source] += 1
        for name, weight in weights.items():
            assert (
                abs(
                    block_counts[name]
                    - Fraction(weight * (slot + 1), sum(weights.values()))
                )
                < 1
            )


def test_downsamples_dominant_source_and_keeps_small_sources(spark):
    df = make_corpus_df(spark, hot=900, b=100, c=100, d=100, rare=2)
    mixture = build_flattened_mixture(df, block_size=2)
    mixed_df = mix_sources(with_colliding_columns(df), mixture)
    assert mixed_df.columns == with_colliding_columns(df).columns
    sources = [row.source for row in mixed_df.collect()]
    # The mean source size is 240.4, and the geometric mean of that and 900 fills 233 blocks.
    assert Counter(sources) == dict(hot=466, b=100, c=100, d=100, rare=2)
    assert abs(sources[:200].count("hot") - 200 * 466 / 768) < 2


def test_mix_ends_when_every_source_reaches_its_quota(spark):
    df = make_corpus_df(spark, a=9001, b=2003, c=997)
    mixed_df = mix_sources(df, build_flattened_mixture(df, block_size=1))
    assert Counter(row.source for row in mixed_df.collect()) == dict(
        a=6001, b=2003, c=997
    )


def test_small_source_is_not_downsampled_in_large_mix(spark):
    df = make_corpus_df(spark, a=8000, b=8000, c=8000, small=99)
    mixed_df = mix_sources(df, build_flattened_mixture(df, block_size=1))
    assert Counter(row.source for row in mixed_df.collect()) == dict(
        a=6943, b=6943, c=6943, small=99
    )


def assert_matches_edf_schedule(spark, sizes):
    """Assert that the flattened mix matches a slot-by-slot earliest-deadline-first simulation."""
    sources = list(Counter(sizes).elements())
    df = make_documents_df(
        spark, [(i, "") for i in range(len(sources))], sources.__getitem__
    )
    rows = schedule_sources(df, build_flattened_mixture(df, block_size=1)).collect()
    assert len({row.position for row in rows}) == len(rows) == len(sources)

    mean = len(sources) / len(sizes)
    quotas = {name: math.ceil(min(n, math.sqrt(n * mean))) for name, n in sizes.items()}
    period = sum(quotas.values())
    block_counts = Counter()
    for slot, row in enumerate(
        sorted((r for r in rows if r.in_mix), key=lambda r: r.slot)
    ):
        deadline, _, name, release = min(
            (
                -(-(block_counts[name] + 1) * period // quota),
                name is not None,
                name,
                release,
            )
            for name, quota in quotas.items()
            if (release := block_counts[name] * period // quota) <= slot
        )
        assert (row.source, row.block, row.share) == (
            name,
            block_counts[name],
            quotas[name] / period,
        )
        assert row.release == release <= slot == row.slot < deadline == row.deadline
        block_counts[name] += 1
    assert block_counts == quotas


def test_long_tail_sources_get_individual_shares_and_deadlines(spark):
    tail = {f"site{i}": 1 + i % 7 for i in range(600)}
    assert_matches_edf_schedule(spark, {"hot": 1200, None: 3, "": 2, **tail})


def test_schedule_is_unchanged_when_period_spans_many_tasks(strained, monkeypatch):
    monkeypatch.setattr(deadlines, "_TASK_BITS", 4)
    monkeypatch.setattr(mixing, "_RUN", 5)
    tail = {f"site{i}": 1 + i % 5 for i in range(20)}
    assert_matches_edf_schedule(strained, {"hot": 150, "warm": 23, None: 3, **tail})


def test_edge_case_rows_and_unlisted_sources(spark):
    get_source = {1: None, 2: "", 3: "banned"}.get
    df = make_documents_df(
        spark, edge_case_texts(), lambda doc_id: get_source(doc_id, "web")
    )
    rows = schedule_sources(
        with_colliding_columns(df), Mixture(dict(web=3, banned=0), others=1)
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in edge_case_texts()
    )
    assert [(row.doc_id, row.slot) for row in rows if not row.in_mix] == [(3, None)]
    assert len({row.position for row in rows}) == len(rows)
    assert {row.share for row in rows if row.doc_id in (1, 2)} == {0.25}


def test_mix_preserves_edge_case_rows_and_shuffles_text_twice(strained, tmp_path):
    df = make_documents_df(strained, edge_case_texts()).selectExpr(
        "*", "map('a', doc_id) AS notes"
    )
    df.write.parquet(str(tmp_path / "texts"))
    mixed_df = mix_sources(
        strained.read.parquet(str(tmp_path / "texts")), Mixture(dict(web=1))
    )
    assert count_shuffles_with_column(mixed_df, "text") == 2
    assert Counter((row.notes["a"], row.text) for row in mixed_df.collect()) == Counter(
        edge_case_texts()
    )


def test_release_and_deadline_slots_are_exact_for_large_period(spark):
    period = 5 * 10**9
    weight = 2_300_000_011
    block = 2_300_000_010
    slot_cols = (
        slot_fn(F.lit(block), F.lit(weight), period)
        for slot_fn in (mixing._release_slot, mixing._deadline_slot)
    )
    assert spark.range(1).select(*slot_cols).first() == (
        block * period // weight,
        period,
    )


def test_weights_can_apply_to_character_counts(spark):
    texts = [(i, "x" * (40 + i % 20)) for i in range(60)]
    texts += [(i, "x" * (i % 7)) for i in range(60, 1000)]
    df = with_colliding_columns(
        make_documents_df(
            spark, texts, lambda doc_id: "long" if doc_id < 60 else "short"
        )
    )
    mixture = Mixture(
        dict(long=1, short=2), slots=39, block_size=100, measure="n_chars"
    )
    char_counts = Counter()
    for row in mix_sources(df, mixture).collect():
        char_counts[row.source] += max(row.n_chars, 1)
        assert abs(char_counts["long"] - char_counts.total() / 3) < 100 + 60
    assert 1300 <= char_counts["long"] < 1360 and 2600 <= char_counts["short"] < 2606


def test_upsampled_source_is_reordered_each_epoch(spark):
    mixture = Mixture(dict(small=1, large=1), block_size=2, epochs=dict(small=3))
    scheduled_df = schedule_sources(make_corpus_df(spark, small=20, large=60), mixture)
    rows = scheduled_df.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(120))
    small_rows = [row for row in rows if row.source == "small"]
    assert [row.epoch for row in small_rows] == [0] * 20 + [1] * 20 + [2] * 20
    orders = {
        tuple(row.doc_id for row in small_rows[start : start + 20])
        for start in (0, 20, 40)
    }
    assert [sorted(order) for order in orders] == [list(range(20))] * 3
    with pytest.raises(ValueError, match="epochs"):
        Mixture(dict(a=1), epochs=dict(b=2))


def test_empty_table_and_invalid_weights(spark):
    empty_df = make_documents_df(spark, [])
    assert mix_sources(empty_df, build_flattened_mixture(empty_df)).collect() == []
    for weights in ({}, dict(a=0.5), dict(a=2, b=-1), dict(a=10**6)):
        with pytest.raises(ValueError):
            Mixture(weights)


def test_job_schedules_every_document_without_python_workers(spark, sample_dir):
    schedule_df = jobs.source_schedule(spark, sample_dir)
    assert not uses_python_workers(schedule_df)
    total = jobs.read_table(spark, sample_dir, "documents").count()
    assert schedule_df.select("position").distinct().count() == total
