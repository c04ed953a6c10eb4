import random
import re
from collections import Counter

import pytest

from ardoise.llm import jobs
from ardoise.llm.quality import (
    BASE_MEASURES,
    QualityRule,
    assess_quality,
    filter_by_quality,
)
from tests.llm.samples import (
    make_documents_df,
    edge_case_texts,
    get_executed_plan,
    make_prose,
    uses_python_workers,
    with_colliding_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x85",
    ]
    random_texts = [
        (100 + i, "".join(rng.choices(fragments, k=i % 70))) for i in range(400)
    ]
    texts = edge_case_texts() + random_texts
    assessed_df = assess_quality(
        with_colliding_columns(make_documents_df(spark, texts))
    )
    assert Counter(
        assessed_df.select("doc_id", "verdict", *BASE_MEASURES).collect()
    ) == Counter(
        (doc_id, "extra", *reference_quality_metrics(text)) for doc_id, text in texts
    )


def test_each_rule_rejects_only_the_text_that_violates_it(spark):
    # Synthetic texts, each deliberately corrupted to fail the rule named by its key.
    words = make_prose(1, 200).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 200, 10)]
    texts = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words * 2),
        "word_length": " ".join(word * 5 if len(word) > 3 else word for word in words),
        "symbols": " || ".join(words),
        "stop_words": " ".join(f"q{word}" for word in words),
        "repeated_lines": "\nMenu\nMenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    df = make_documents_df(spark, enumerate(texts.values()))
    results = (
        assess_quality(df).orderBy("doc_id").select("failed_rules", "kept").collect()
    )
    assert results == [([name] if name else [], not name) for name in texts]
    assert [
        row.doc_id for row in filter_by_quality(with_colliding_columns(df)).collect()
    ] == [0]


def test_bounds_are_inclusive_and_rules_are_validated(spark):
    df = make_documents_df(spark, [(1, "a# b"), (2, "a# b#"), (3, None)])
    rule = QualityRule("half", "n_symbols", per="n_words", at_least=0.5, at_most=0.5)
    assert sorted(row.doc_id for row in filter_by_quality(df, [rule]).collect()) == [
        1,
        3,
    ]
    assert filter_by_quality(df, [], stop_words=[]).count() == 3
    with pytest.raises(ValueError):
        QualityRule("unknown", "n_vowels")


def test_empty_table(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []


def test_job_is_projection_only_and_matches_labels(spark, sample_dir):
    report_df = jobs.quality_report(spark, sample_dir)
    assert not uses_python_workers(report_df) and "Exchange" not in get_executed_plan(
        report_df
    )
    assert get_executed_plan(report_df).count(WORD.pattern) == 1
    labelled_rows = report_df.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    for row in labelled_rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)
