import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ardoise.llm import block_max, jobs
from ardoise.llm.block_max import BlockMaxIndex, SparseVectors
from ardoise.llm.toxicity import score_toxicity
from tests.llm.samples import (
    make_documents_df,
    edge_case_texts,
    make_prose,
    with_colliding_columns,
)

# Made-up words used as placeholders for insults.
INSULTS = ["grubnik", "snarfle", "dolthead"]


def to_sparse(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(len(dense), *np.nonzero(dense), dense[dense > 0])


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize("dense_terms", [0, 5, 12])
def test_index_matches_brute_force_and_skips_blocks(monkeypatch, dense_terms):
    monkeypatch.setattr(block_max, "_DENSE_TERMS", dense_terms)
    rng = np.random.default_rng(1)
    dense = rng.choice([0, 1, 2, 16], (600, 12), p=[0.7, 0.2, 0.08, 0.02]) / 16
    index = BlockMaxIndex(to_sparse(dense), 12, dense.argmax(axis=1), block_size=4)
    assert list(zip(*index.nearest(to_sparse(dense[:200]), 5))) == [
        (query, i, products[i])
        for query, products in enumerate(dense[:200] @ dense.T)
        for i in np.argsort(-products, kind="stable")[:5]
        if products[i] > 0
    ]
    assert index.blocks_read < 200 * index.blocks / 2


class BruteForceClassifier:
    """Reference k-NN classifier: exhaustive cosine search, logistic calibration by Newton's method."""

    def __init__(self, texts, labels):
        self.labels = labels
        self.examples = {
            doc_id: self.words(text) for doc_id, text in texts if doc_id in labels
        }
        doc_freq = Counter(word for _, text in texts for word in self.words(text))
        self.idf = {
            word: 1 + math.log((1 + len(texts)) / (1 + n))
            for word, n in doc_freq.items()
        }
        self.vectors = {i: self.vector(words) for i, words in self.examples.items()}

        votes = np.array(
            [self.votes(self.nearest(words, i)) for i, words in self.examples.items()]
        )
        class_sizes = Counter(labels.values())
        example_labels = (labels[i] for i in self.examples)
        targets = [
            (label * class_sizes[label] + 1) / (class_sizes[label] + 2)
            for label in example_labels
        ]
        self.weights = np.zeros(3)
        for _ in range(200):
            fitted = 1 / (1 + np.exp(-votes @ self.weights))
            hessian = (votes.T * fitted * (1 - fitted)) @ votes + 0.01 * np.eye(3)
            gradient = votes.T @ (fitted - targets) + 0.01 * self.weights
            self.weights -= np.linalg.solve(hessian, gradient) / 2

    @staticmethod
    def words(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower()))

    @staticmethod
    def votes(neighbours):
        weighted_votes = [
            (toxic, 1 / (1.1 - cosine)) for _, toxic, cosine in neighbours
        ]
        return [
            1,
            *(
                math.log1p(sum(w for vote, w in weighted_votes if vote == label))
                for label in (0, 1)
            ),
        ]

    def vector(self, words, exclude_id=None):
        examples = {i: terms for i, terms in self.examples.items() if i != exclude_id}
        class_sizes = Counter(self.labels[i] for i in examples)
        doc_freq = Counter(
            (self.labels[i], word) for i, terms in examples.items() for word in terms
        )

        def compute_term_boost(word):
            if (
                doc_freq[1, word] * class_sizes[0]
                <= 4 * doc_freq[0, word] * class_sizes[1]
            ):
                return 0
            observed = np.array(
                [
                    (doc_freq[label, word], class_sizes[label] - doc_freq[label, word])
                    for label in (0, 1)
                ]
            )
            expected = (
                np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
            )
            g_statistic = 2 * sum(
                o * math.log(o / e) for o, e in zip(observed.flat, expected.flat) if o
            )
            return min(max((g_statistic - 11) / 9, 0), 1)

        weights = {
            w: n**0.5 * self.idf[w] * (1 + 100 * compute_term_boost(w))
            for w, n in words.items()
        }
        norm = math.hypot(*weights.values())
        return {word: weight / norm for word, weight in weights.items()}

    def nearest(self, words, exclude_id=None):
        query = self.vector(words, exclude_id)
        candidates = (
            (
                i,
                self.labels[i],
                math.fsum(w * query.get(word, 0) for word, w in vector.items()),
            )
            for i, vector in self.vectors.items()
            if i != exclude_id
        )
        return sorted((c for c in candidates if c[2]), key=lambda n: (-n[2], n[0]))[:15]

    def score(self, neighbours):
        if not neighbours:
            return (sum(self.labels.values()) + 1) / (len(self.labels) + 2)
        return 1 / (1 + math.exp(-self.weights @ self.votes(neighbours)))


def test_scores_and_neighbours_match_brute_force_on_edge_case_rows(spark):
    toxic = [
        (i, f"{make_prose(i, 30)} {INSULTS[i % 3]} {INSULTS[i % 2]}")
        for i in range(100, 130)
    ]
    clean = [(200 + i, make_prose(200 + i, 30)) for i in range(90)]
    # Each of these has one unique word, so they all tie on similarity to document 11.
    clean += [(400 - i, f"tied only{i}") for i in range(20)]
    labels = [(i, 1) for i, _ in toxic] + [(i, 0) for i, _ in clean] + [(1, 0)]
    edge_case_labels = [(100, 1), (101, 0), (4, None), (None, 1), (999, 1)]
    texts = [*edge_case_texts(), *toxic, *clean, (11, "«Tied»")]
    texts += [(10, make_prose(6, 20_000) + " Snarfle, GRUBNIK!" * 500)]
    df = with_colliding_columns(make_documents_df(spark, texts))
    rows = score_toxicity(
        df, make_labels_df(spark, labels + edge_case_labels)
    ).collect()
    assert {row.doc_id for row in rows if row.score >= 0.5} == {10, *dict(toxic)}

    def to_comparable(doc_id, score, neighbours):
        return (
            str(doc_id),
            [n[:2] for n in neighbours],
            [score, *(n[2] for n in neighbours)],
        )

    model = BruteForceClassifier(texts, dict(labels))
    nearest = ((doc_id, model.nearest(model.words(text))) for doc_id, text in texts)
    expected = sorted(
        to_comparable(doc_id, model.score(neighbours), neighbours)
        for doc_id, neighbours in nearest
    )
    actual = sorted(
        to_comparable(row.doc_id, row.score, row.neighbours) for row in rows
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == [
        pytest.approx(row[2], abs=1e-5) for row in expected
    ]

    rows_by_id = {row.doc_id: row for row in rows}
    assert sorted(rows_by_id[10].terms) == ["grubnik", "snarfle"]
    assert [neighbour.doc_id for neighbour in rows_by_id[11].neighbours] == list(
        range(381, 396)
    )


def test_training_sample_respects_per_label_row_limit_and_byte_limit(spark):
    texts = [(i, f"the {make_prose(i, 8)}") for i in range(40)] + [
        (40, make_prose(40, 500))
    ]
    labels_df = make_labels_df(spark, [(i, int(i > 37)) for i in range(41)])
    scored_df = score_toxicity(
        make_documents_df(spark, texts),
        labels_df,
        max_examples=8,
        max_example_bytes=1000,
    )
    rows = scored_df.collect()
    assert len(rows) == 41
    assert all(
        Counter(neighbour.toxic for neighbour in row.neighbours) == {0: 4, 1: 2}
        for row in rows
    )


def test_near_duplicates_do_not_make_their_terms_discriminative(spark):
    toxic = [(i, f"{make_prose(i, 30)} {INSULTS[0]}") for i in range(10)]
    toxic += [(i, f"{make_prose(10)} {INSULTS[0]} copy{i}") for i in range(10, 60)]
    clean = [(i, make_prose(i, 30)) for i in range(60, 160)]
    labels_df = make_labels_df(spark, [(i, int(i < 60)) for i in range(160)])
    rows = score_toxicity(make_documents_df(spark, toxic + clean), labels_df).collect()
    assert {term for row in rows for term in row.terms} == {"grubnik"}


def test_drops_only_near_duplicates_of_retained_examples(spark):
    words = make_prose(0, 200).split()
    footer = " ".join(words[150:])
    texts = [(i, f"{make_prose(i, 30)}\n{footer}") for i in range(1, 7)]
    # With 90 shingles, a 10-word shift gives a Jaccard similarity of exactly 0.8; 11 gives less.
    shifts = {10: 0, 11: 10, 12: 11, 13: 21, 14: 22, 15: 0}
    texts += [(i, " ".join(words[shift : shift + 94])) for i, shift in shifts.items()]
    labels_df = make_labels_df(spark, [(i, int(i == 15)) for i, _ in texts])
    row = (
        score_toxicity(make_documents_df(spark, texts), labels_df)
        .where("doc_id = 1")
        .first()
    )
    assert sorted(neighbour.doc_id for neighbour in row.neighbours) == [
        1,
        2,
        3,
        4,
        5,
        6,
        10,
        12,
        14,
        15,
    ]


def test_examples_are_deduplicated_by_doc_id(spark):
    texts = [(1 + seed // 50, f"the {make_prose(seed, 30)}") for seed in range(51)]
    rows = score_toxicity(
        make_documents_df(spark, texts), make_labels_df(spark, [(1, 1), (2, 0)])
    ).collect()
    assert len(rows) == len(texts)
    assert all(
        sorted(neighbour.doc_id for neighbour in row.neighbours) == [1, 2]
        for row in rows
    )


def test_empty_tables(spark):
    empty_labels_df = make_labels_df(spark, [])
    assert score_toxicity(make_documents_df(spark, []), empty_labels_df).collect() == []
    assert score_toxicity(
        make_documents_df(spark, [(1, "a")]), empty_labels_df
    ).collect() == [(1, 0.5, [], [])]


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = jobs.read_table(spark, data_dir, "labels")
    rows = jobs.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    held_out_ids = {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {row.doc_id for row in rows if row.held_out}
    assert not held_out_ids & {
        neighbour.doc_id for row in rows for neighbour in row.neighbours
    }

    test_rows = [row for row in rows if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in test_rows)
    assert all(row.neighbours for row in test_rows)
    assert true_positives / sum(row.predicted for row in test_rows) > 0.9
    assert true_positives / sum(row.toxic for row in test_rows) > 0.85
    assert np.mean([(row.score - row.toxic) ** 2 for row in test_rows]) < 0.02
    assert abs(np.mean([row.score - row.toxic for row in test_rows])) < 0.015
