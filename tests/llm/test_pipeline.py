from collections import Counter

import numpy as np

import corpus_pipeline
from ardoise.sources.scratch import materialize
from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    edge_case_texts,
    texts_with_shared_passages,
    make_prose,
    with_colliding_columns,
)


def test_every_stage_transforms_corpus_with_edge_case_rows(spark):
    passage = make_prose(50, 90)
    texts = [
        *edge_case_texts(),
        (10, make_prose(10)),
        (11, make_prose(10).replace(" ", "  ")),
        *((12 + i, f"{make_prose(12 + i)}{i}{passage}{i}") for i in range(2)),
        *((100 + i, make_prose(100 + i)) for i in range(160)),
    ]
    df = with_colliding_columns(
        make_documents_df(
            spark, texts, lambda i: "hot" if 100 <= (i or 0) < 260 else "b"
        )
    )
    columns, results = df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = materialize(stage(spark, df, "unused"))
        results.append(df.collect())
    filtered, deduped, trimmed, mixed, packed = results

    def count_small_source_ids(rows):
        return Counter(row.doc_id for row in rows if row.source == "b")

    assert count_small_source_ids(filtered) == Counter(
        [None, 6, 6, 7, 7, 9, 10, 11, 12, 13]
    )
    assert count_small_source_ids(deduped) == Counter([None, 6, 7, 7, 9, 10, 12, 13])
    assert set(trimmed) - set(deduped) == {
        row for row in trimmed if row.doc_id in (12, 13)
    }
    assert {(row.text, row.n_chars) for row in trimmed if row.doc_id == 12} == {
        (f"{make_prose(12)}00", len(make_prose(12)) + 2)
    }
    assert count_small_source_ids(mixed) == count_small_source_ids(trimmed) and set(
        mixed
    ) < set(trimmed)
    assert Counter(
        token for piece in packed for token in np.frombuffer(piece.ids, "<u4").tolist()
    ) == Counter(
        token for row in mixed for token in [*reference_token_ids(row.text), 0]
    )


def test_removes_passages_over_50_words_and_keeps_shorter_ones(spark):
    unspaced = "".join(make_prose(1, 100).split())
    texts = dict(
        [*texts_with_shared_passages(), (1, f"a{unspaced}b"), (2, f"c{unspaced}d")]
    )
    trimmed_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents_df(spark, texts.items()), "unused"
    )
    removed_chars = {
        row.doc_id: len(texts[row.doc_id]) - row.n_chars for row in trimmed_df.collect()
    }
    # Each word of a shared passage has four letters, and the passage has a space on either side.
    assert removed_chars == {
        **dict.fromkeys([500, 501, 502], 0),
        **dict.fromkeys([510, 511, 512], 51 * 5 + 1),
        **dict.fromkeys([600, 601, 602], 60 * 5 + 1),
        **dict.fromkeys([1, 2], len(unspaced)),
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
