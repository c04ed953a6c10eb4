import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_128_hexdigest

from ardoise.llm import jobs
from ardoise.llm.repeats import (
    mark_repeats,
    remove_repeats,
    find_repeat_groups,
    mark_repeats_and_passages,
)
from ardoise.llm.suffix_array import RollingHash, find_maximal_repeats
from tests.llm.samples import (
    make_documents_df,
    edge_case_texts,
    texts_with_shared_passages,
    make_prose,
    with_colliding_columns,
)


def brute_force_spans(texts, width):
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hashlib.md5(data[pos : pos + width]).digest()
            for pos in range(len(data) - width + 1)
        ]
        for data in encoded
    ]
    counts = Counter(digest for doc_hashes in window_hashes for digest in doc_hashes)
    for data, doc_hashes in zip(encoded, window_hashes):
        mask = bytearray(len(data))
        for pos in (pos for pos, digest in enumerate(doc_hashes) if counts[digest] > 1):
            mask[pos : pos + width] = b"x" * width
        yield tuple(run.span() for run in re.finditer(b"x+", mask))


def assert_spans_match_brute_force(marked_df, texts, width):
    ids, contents = zip(*texts)
    expected = zip(ids, brute_force_spans(contents, width))
    actual = ((row.doc_id, tuple(map(tuple, row.spans))) for row in marked_df.collect())
    assert Counter(actual) == Counter(expected)


def always_colliding(data, width):
    return np.zeros(len(data) - width + 1, np.uint64)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab", min_size=3, max_size=14).map(str.encode), min_size=1, max_size=4
    ),
    st.sampled_from([RollingHash(), always_colliding]),
)
def test_maximal_repeats_match_brute_force(strings, hasher):
    occurrences = defaultdict(set)
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                occurrences[string[start:end]].add((index, start))

    def has_distinct_bytes(offsets):
        return (
            len(
                {strings[n][pos : pos + 1] if pos >= 0 else b"" for n, pos in offsets}
                - {b""}
            )
            > 1
        )

    def any_out_of_bounds(offsets):
        return any(not 0 <= pos < len(strings[n]) for n, pos in offsets)

    expected = [
        (len(repeat), sorted(positions))
        for repeat, positions in occurrences.items()
        if len(positions) > 1
        and all(
            has_distinct_bytes(neighbours) or any_out_of_bounds(neighbours)
            for neighbours in (
                [(n, pos + shift) for n, pos in positions]
                for shift in (-1, len(repeat))
            )
        )
    ]
    assert sorted(expected) == sorted(
        (length, sorted(suffixes[low:high]))
        for suffixes, repeats in find_maximal_repeats(strings, 3, hasher)
        for length, low, high in repeats
    )


@pytest.mark.parametrize("width, shard_fragments", [(12, 4096), (12, 3), (40, 2)])
def test_spans_match_brute_force_regardless_of_anchor_sharding(
    strained, width, shard_fragments
):
    rng = random.Random(width)
    parts = ["a", "b", "é", "abab" * 6, make_prose(1, 9), make_prose(2, 5)]
    texts = [
        (i, "".join(rng.choices(parts, [30, 30, 9, 1, 1, 1], k=i))) for i in range(70)
    ]
    marked_df = mark_repeats(make_documents_df(strained, texts), width, shard_fragments)
    assert_spans_match_brute_force(marked_df, texts, width)


def brute_force_passages(texts, width, min_words):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    docs_by_window = defaultdict(list)
    for document in encoded:
        for pos in range(len(data := document[1]) - width + 1):
            docs_by_window[data[pos : pos + width]].append(document)
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if len(set(docs_by_window[data[pos : pos + width]])) > 1:
                mask[pos : pos + width] = b"x" * width
        for start, end in (run.span() for run in re.finditer(b"x+", mask)):
            if len(data[start:end].split()) >= min_words:
                prefix = data[start : start + width]
                yield doc_id, start, end, xxh3_128_hexdigest(prefix).upper(), len(
                    docs_by_window[prefix]
                )


@pytest.mark.parametrize("shard_fragments", [4096, 3])
def test_shared_passages_and_groups_match_brute_force(spark, shard_fragments):
    rng = random.Random(1)
    parts = ["a", "b", "é ", "ab " * 8, make_prose(1, 9), make_prose(2, 5)]
    texts = [
        (i, "".join(rng.choices(parts, [30, 30, 9, 1, 1, 1], k=i))) for i in range(60)
    ]
    texts += [
        (60, None),
        (None, make_prose(2, 5)),
        (61, make_prose(3, 9) * 3),
        *[(62, make_prose(4, 9))] * 2,
    ]
    marked_df = mark_repeats_and_passages(
        with_colliding_columns(make_documents_df(spark, texts)),
        40,
        passage_bytes=12,
        passage_words=3,
        shard_fragments=shard_fragments,
    )
    actual = [
        (row.doc_id, *passage)
        for row in marked_df.collect()
        for passage in row.passages
    ]
    assert actual and Counter(actual) == Counter(brute_force_passages(texts, 12, 3))


def test_job_reports_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    make_documents_df(spark, texts_with_shared_passages()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = jobs.repeated_passages(spark, str(tmp_path)).collect()
    assert not any(row.n_removed for row in rows)
    groups = defaultdict(set)
    for row in filter(lambda row: row.has_repeated_passage, rows):
        (passage,) = row.passages
        assert (
            row.n_passage_bytes == passage.end - passage.start
            and passage.occurrences == 3
        )
        groups[passage.group_id].add(row.doc_id)
    assert sorted(map(sorted, groups.values())) == [[510, 511, 512], [600, 601, 602]]


def test_edge_case_rows_and_min_length_boundary(spark):
    passage = make_prose(9, 200).replace("é", "e")
    texts = [
        *edge_case_texts(),
        *[(20, f"<{passage[:399]}>"), (21, f"[{passage[:399]}]")],
        *[(22, f"<{passage[400:800]}>"), (23, f"[{passage[400:800]}]")],
        (24, make_prose(5, 30_000)[65_000:66_000]),
    ]
    marked_df = mark_repeats(with_colliding_columns(make_documents_df(spark, texts)))
    assert_spans_match_brute_force(marked_df, texts, 400)


@pytest.mark.parametrize("shard_fragments", [4096, 2])
def test_repeat_group_covers_full_passage_and_all_occurrences(spark, shard_fragments):
    passage, other = (make_prose(seed, 30).replace("é", "e") for seed in (1, 2))
    texts = [
        (1, f"1{passage}!{other}"),
        (2, f"22{passage}?"),
        (3, f"{passage}; {passage}:{other}"),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(
        make_documents_df(spark, texts), 20, shard_fragments
    ).collect():
        groups[row.group_id, row.length].add((row.doc_id, row.start))
    size = len(passage)
    assert len(groups) == 2 and {
        length: occurrences for (_, length), occurrences in groups.items()
    } == {
        size: {(1, 1), (2, 2), (3, 0), (3, size + 2)},
        len(other): {(1, size + 2), (3, 2 * size + 3)},
    }


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    # In UTF-8, "é" and "è" share their first byte, "é" and "©" their last.
    texts = [
        (1, "aé shared words èb"),
        (2, "c© shared words éd"),
        (3, None),
        (4, "alone"),
    ]
    df = with_colliding_columns(make_documents_df(spark, texts))
    deduped_df = remove_repeats(df, min_bytes=10)
    assert deduped_df.columns == df.columns
    assert sorted(deduped_df.select("doc_id", "text", "spans").collect()) == [
        (1, "ab", "extra"),
        (2, "cd", "extra"),
        (3, None, "extra"),
        (4, "alone", "extra"),
    ]


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = jobs.read_table(spark, sample_dir, "documents").collect()
    expected = []
    for row, spans in zip(rows, brute_force_spans([row.text for row in rows], 400)):
        kept_bytes = bytearray(data := row.text.encode())
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (row.doc_id, len(data), len(data) - len(kept_bytes), len(spans), digest)
        )
    report = jobs.repeated_passages(spark, sample_dir).collect()
    assert sorted(row[:5] for row in report) == sorted(expected)
