import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ardoise.llm import encoder, jobs
from ardoise.llm.tokens import count_tokens, encode_documents
from tests.llm.samples import (
    TOKENIZER_PATH,
    make_documents_df,
    reference_token_ids,
    edge_case_texts,
    make_prose,
    collect_records,
    with_colliding_columns,
)

ENCODER = encoder.Encoder(Path(TOKENIZER_PATH).read_text())
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85\xa0  　᠎﻿'.,|<>_aZ7é٣ßà漢😀",
    *["'s", "'ll", "the", "  ", "\n\n", "123", "<|endoftext|>", "endoftext", "é"],
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(max_size=20), min_size=1, max_size=6))
def test_splitting_at_stable_boundaries_preserves_token_ids(texts):
    encoded = ENCODER.encode(
        pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
    )
    assert [ids.tolist() for ids in encoded.by_text()] == [
        reference_token_ids(text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoder, "_MEMORY_BYTES", 500)
    for seed in (1, 2, 1):
        assert ENCODER.encode(
            pa.array([make_prose(seed)])
        ).ids.tolist() == reference_token_ids(make_prose(seed))


def test_concatenated_chunks_match_full_text_token_ids(spark):
    # Runs without a stable boundary force the overlap to widen twice.
    texts = [
        make_prose(1, 40),
        "a" * 300 + " b",
        "漢字😀" * 40,
        "a" + " " * 200 + "\n\nb",
        "<|endoftext|>" * 20 + " it's    they'll" * 10,
        "seven77",
        "",
    ]
    df = make_documents_df(spark, enumerate(texts))
    chunks = collect_records(
        encode_documents(df, chunk_bytes=7, overlap_bytes=3).orderBy("first_byte")
    )
    for doc_id, text in enumerate(texts):
        doc_chunks = [chunk for chunk in chunks if chunk["doc_id"] == doc_id]
        assert [
            token for chunk in doc_chunks for token in chunk["ids"]
        ] == reference_token_ids(text)
    assert sum(chunk["doc_id"] == 0 for chunk in chunks) > 20


def test_counts_tokens_for_edge_case_rows(spark):
    texts = [*edge_case_texts(), (9, make_prose(5, 30_000))]
    counts = count_tokens(
        with_colliding_columns(make_documents_df(spark, texts))
    ).collect()
    assert Counter(map(tuple, counts)) == Counter(
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in texts
    )


def test_duplicate_long_rows_are_counted_separately_when_overlap_widens(strained):
    text = "a" * 100 + " b c"
    df = make_documents_df(strained, [(None, text)] * 40 + [(None, None)] * 40)
    assert Counter(count_tokens(df, chunk_bytes=16, overlap_bytes=8).collect()) == {
        (None, len(text), len(reference_token_ids(text))): 40,
        (None, 0, 0): 40,
    }


def test_empty_table(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []


def test_rejects_tokenizer_without_guaranteed_stable_boundaries(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encoder.broadcast_encoder(
            spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_job_matches_reference_tokenizer(spark, sample_dir):
    documents = jobs.read_table(spark, sample_dir, "documents").collect()
    sizes = {
        row.doc_id: (len(row.text.encode()), len(reference_token_ids(row.text)))
        for row in documents
    }
    assert sorted(jobs.token_counts(spark, sample_dir).collect()) == sorted(
        (doc_id, num_bytes, num_tokens, num_tokens > 1024)
        for doc_id, (num_bytes, num_tokens) in sizes.items()
    )
