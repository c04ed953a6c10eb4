"""Size-bounded sampling of labelled training examples, with near-duplicate removal."""

import math
from collections import defaultdict
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ardoise.llm.suffix_array import RollingHash
from ardoise.llm.terms import TermCounts, count_terms, split_terms
from ardoise.sources.scratch import materialize

# Texts are near-duplicates if the Jaccard similarity of their word shingles meets the threshold.
_SHINGLE_WORDS = 5
_NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize into lowercase runs of Unicode letters and digits, using ``split_terms``."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{N}\x00-\x7F]", " "
    )
    return split_terms(normalized.cast(pa.large_binary()))


class LabelledExamples(NamedTuple):
    """Bag-of-words counts for labelled texts, sorted by id."""

    ids: np.ndarray
    toxic: np.ndarray
    vocabulary: pa.Array
    words: TermCounts
    # Number of clean and toxic labels before sampling.
    population: tuple[int, int]


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> LabelledExamples:
    """Sample up to ``max_examples // 2`` texts per label, selected by a hash of ``doc_id``.

    The longest texts are dropped until the total size fits within ``max_bytes``.
    """
    labelled_df = materialize(
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(documents.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    )
    clean_df, toxic_df = (
        labelled_df.where(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples // 2)
        for label in (False, True)
    )
    # Deduplicate by doc_id; otherwise an id shared by many texts could exceed the sample limit.
    texts_df = documents.join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
    sampled_df = materialize(
        texts_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    text_size = F.octet_length("text")
    cumulative_size = (
        F.sum(text_size).over(Window.orderBy(text_size, "doc_id")).alias("so_far")
    )
    kept_df = sampled_df.select("doc_id", cumulative_size).where(
        F.col("so_far") <= max_bytes
    )
    sample = (
        sampled_df.join(F.broadcast(kept_df), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    sample = sample.filter(pa.array(_flag_originals(sample), pa.bool_()))
    rows, words = split_words(sample["text"].combine_chunks())
    term_counts, _ = count_terms(rows, words, words.dictionary)
    return LabelledExamples(
        sample["doc_id"].to_numpy(),
        sample["toxic"].to_numpy(),
        words.dictionary,
        TermCounts(*(column.astype(np.int32) for column in term_counts)),
        tuple(labelled_df.selectExpr("count_if(NOT toxic)", "count_if(toxic)").first()),
    )


def _flag_originals(sample: pa.Table) -> list[bool]:
    """Return a mask that is False for near-duplicates of an earlier kept text with the same label.

    Without deduplication, every word in a heavily duplicated text would appear to predict its
    label. Candidate pairs come from prefix filtering: similar sets must share one of their rarest
    shingles, so comparing only those pairs produces no false negatives.
    """
    if not len(sample):
        return []
    rows, words = split_words(sample["text"].combine_chunks())
    word_ids = words.indices.to_numpy().astype(np.uint64) + np.uint64(1)
    hasher = RollingHash()
    labels = sample["toxic"].to_pylist()
    shingle_sets = [
        np.unique(
            hasher(
                np.pad(text, (0, max(0, _SHINGLE_WORDS - len(text)))), _SHINGLE_WORDS
            )
        )
        for text in np.split(word_ids, rows.searchsorted(np.arange(1, len(sample))))
    ]
    all_shingles = np.sort(np.concatenate(shingle_sets))
    shared_counts = []
    inverted_index = defaultdict(list)
    is_original = []
    num, denom = _NEAR_DUPLICATE_THRESHOLD.as_integer_ratio()

    def is_similar(i: int, j: int) -> bool:
        min_overlap = (
            (len(shingle_sets[i]) + len(shingle_sets[j])) * num / (num + denom)
        )
        if min(shared_counts[i], shared_counts[j]) < min_overlap:
            return False
        return (
            len(np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True))
            >= min_overlap
        )

    for row, shingles in enumerate(shingle_sets):
        counts = all_shingles.searchsorted(
            shingles, "right"
        ) - all_shingles.searchsorted(shingles, "left")
        shared_counts.append(np.count_nonzero(counts > 1))
        max_unmatched = len(shingles) - math.ceil(
            _NEAR_DUPLICATE_THRESHOLD * len(shingles)
        )
        rarest = counts.argsort(kind="stable")[: max_unmatched + 1]
        keys = [
            (labels[row], shingle)
            for shingle in shingles[rarest[counts[rarest] > 1]].tolist()
        ]
        candidates = set().union(*(inverted_index[key] for key in keys))
        is_original.append(
            not any(is_similar(row, candidate) for candidate in candidates)
        )
        for key in keys if is_original[-1] else []:
            inverted_index[key].append(row)
    return is_original
