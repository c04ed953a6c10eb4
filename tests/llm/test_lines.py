import random
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from ardoise.llm import jobs, lines
from ardoise.llm.lines import compute_keep_bitmaps, remove_repeated_lines
from tests.llm.samples import (
    make_documents_df,
    count_shuffles_with_column,
    edge_case_texts,
    with_colliding_columns,
)
from tests.support import assert_same_table, measured, run_sql, session_with

# Synthetic boilerplate line of exactly 40 characters.
NOTICE = "All rights reserved by École Ardoise Ltd"


def brute_force_line_dedup(texts, min_chars, min_documents):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    def priority_key(document):
        doc_id, text = document
        signed_digest = (xxh64_intdigest((text or "").encode(), 42) + 2**63) % 2**64
        return doc_id is None, -(doc_id or 0), signed_digest

    docs_by_line = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text))
    canonical_docs = {
        line: min(docs, key=priority_key)
        for line, docs in docs_by_line.items()
        if len(line) >= min_chars and len(docs) >= min_documents
    }
    for doc in texts:
        kept_lines = (
            line
            for line in (doc[1] or "").split("\n")
            if canonical_docs.get(normalize(line), doc) == doc
        )
        yield doc[0], doc[1] and "\n".join(kept_lines)


@pytest.fixture(scope="module")
def many_ranges(spark):
    """Return a session that splits lines across many range partitions and small Arrow batches."""
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return session_with(spark, settings)


@pytest.mark.parametrize("min_documents", [2, 5])
def test_matches_brute_force_across_partition_and_batch_boundaries(
    many_ranges, min_documents
):
    rng = random.Random(min_documents)
    pool = (
        ["hot line"] * 60 + [" HOT line\r", "ho", ""] + [f"line {i}" for i in range(70)]
    )
    texts = [(i, "\n".join(rng.choices(pool, k=i % 13))) for i in range(90)]
    texts += [
        texts[25],
        (89, "hot line\nother"),
        (None, "hot line"),
        (None, "line 1\nhot line"),
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(many_ranges, texts), 3, min_documents
    )
    expected = Counter(brute_force_line_dedup(texts, 3, min_documents))
    assert (
        Counter(deduped_df.select("doc_id", "text").collect())
        == expected
        != Counter(texts)
    )


def test_line_in_every_document_does_not_skew_partitions(many_ranges, monkeypatch):
    materialized_dfs = []
    materialize = lines.materialize
    monkeypatch.setattr(
        lines, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    texts = [(i, f"{i}\n{NOTICE}") for i in range(1300)]
    bitmaps = compute_keep_bitmaps(materialize(make_documents_df(many_ranges, texts)))
    assert sorted(bitmaps.collect()) == [
        (i, [1, 2] if i < 1299 else []) for i in range(1300)
    ]
    (scanned_df,) = (df for df in materialized_dfs if "settled" in df.columns)
    partition_sizes = Counter(scanned_df.selectExpr("spark_partition_id()").collect())
    assert len(partition_sizes) == 13 and max(partition_sizes.values()) < 200
    assert count_shuffles_with_column(bitmaps, "text") == 0


def test_unchanged_documents_are_not_shuffled(strained):
    texts = [(i, f"{i}\n{NOTICE}" if i % 100 == 0 else str(i)) for i in range(3000)]
    materialized_df = lines.materialize(make_documents_df(strained, texts))
    with measured(strained, "shuffle records written") as exchanges:
        rows = remove_repeated_lines(materialized_df).select("doc_id", "text").collect()
    assert (
        Counter(rows) == Counter(brute_force_line_dedup(texts, 40, 5)) != Counter(texts)
    )
    assert sum(records for _, records in exchanges) < len(texts) / 10


def test_edge_case_rows_and_length_and_frequency_thresholds(spark):
    short = NOTICE[:-1]
    rare = NOTICE.replace("Ltd", "Inc")
    texts = [*edge_case_texts(), (10, f"\t{NOTICE.upper()} \r"), (11, NOTICE.lower())]
    texts += [(20 + i, f"{NOTICE}\n{short}\n\n{rare}\n{NOTICE}\n") for i in range(4)]
    texts += [(15, "\n".join([short, NOTICE, NOTICE] * 20_000))]
    df = with_colliding_columns(make_documents_df(spark, texts))
    deduped_df = remove_repeated_lines(df)
    assert deduped_df.columns == df.columns
    rows = deduped_df.collect()
    assert {row.flips for row in rows} == {"extra"}
    assert Counter(row[:2] for row in rows) == Counter(
        brute_force_line_dedup(texts, 40, 5)
    )
    text_by_id = {row.doc_id: row.text for row in rows}
    assert [text_by_id[doc_id] for doc_id in (10, 11, 22, 23)] == [
        "",
        NOTICE.lower(),
        f"{short}\n\n{rare}\n",
        dict(texts)[23],
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    report = jobs.repeated_lines(spark, sample_dir).drop("flips").toArrow()
    assert sum(report["n_dropped"].to_pylist()) > 0
    assert_same_table(report, run_sql(sample_dir, jobs.REPEATED_LINES_SQL))
