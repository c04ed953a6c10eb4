"""Toxicity scoring by k-nearest-neighbour search over labelled examples.

Each text is represented as a TF-IDF vector: the square root of a word's count times its inverse
document frequency (IDF) in the whole corpus. Indicative words, which are much more common in toxic
examples, are boosted so that the text's topic does not dominate the similarity; no words are
dropped. The nearest examples by exact cosine similarity are retrieved from a block-max inverted
index, and each votes for its label with inverse-distance weighting. A logistic regression, fitted
on leave-one-out votes among the examples, converts the votes to a probability.

Only the examples are sampled. Out-of-vocabulary (OOV) words, which appear in no example, cannot
change the neighbour ranking but do increase the vector norm. Their number is unbounded, so they are
counted and weighted with a join rather than a broadcast. The texts themselves are scanned twice and
never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.llm.batches import Batches, build_list_array, split_batches
from ardoise.llm.block_max import BlockMaxIndex, SparseVectors
from ardoise.llm.columns import KEY_TYPE, document_key
from ardoise.llm.examples import LabelledExamples, sample_examples, split_words
from ardoise.llm.terms import TermCounts, count_terms
from ardoise.llm.workers import PerWorker
from ardoise.operators.core.joins import skew_join
from ardoise.sources.scratch import materialize, releasing_shuffles

# To be indicative, a word must be over this many times as common in toxic examples as in clean.
_MIN_LIFT = 4
# A word's indicator strength rises linearly from 0 to 1 between these G-test statistics, which
# correspond to p-values of about 1e-3 and 1e-5.
_EVIDENCE = (11, 20)
# Unit vector components are rounded up to this many fractional bits. Dot products then have no
# rounding error, so equal cosines compare equal regardless of summation order.
_PLACES = 26
# Added to every cosine distance so that an exact match does not dominate the vote.
_MIN_DISTANCE = 0.1
_RIDGE_PENALTY = 0.01
_TEXTS_AT_ONCE, _BYTES_AT_ONCE = 384, 2**20

_WORD_COUNTS_SCHEMA = (
    f"key {KEY_TYPE}, unseen array<string>, counts array<long>,"
    " seen array<long>, holders array<long>"
)
_NEIGHBOURS_SCHEMA = (
    f"key {KEY_TYPE}, mass double, terms array<string>,"
    " neighbours array<struct<doc_id: long, toxic: boolean, cosine: double>>"
)


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    emphasis: float = 100.0,
    max_examples: int = 4096,
    max_example_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and supporting evidence for each row.

    The evidence consists of the indicative ``terms`` in the text and its ``neighbours``, the nearest
    examples that share a word with it. Ties are broken by ascending id. ``labels`` has columns
    ``doc_id`` and ``toxic`` (0 or 1). A fully indicative word has its weight multiplied by
    ``1 + emphasis``. ``max_examples`` and ``max_example_bytes`` limit the sample of labelled rows
    (see ``sample_examples``), and therefore all data that is broadcast or collected.

    The score depends only on the text, which may be of any length. A text with no neighbours, such
    as a null or empty one, gets the smoothed fraction of toxic labels, or 0.5 if there are no labels.
    Null labels and ids are excluded from training, and an id is toxic if any of its labels is.
    Duplicates and near-duplicates with the same label count as one example, and of the texts that
    share an id, only the maximum is used. Duplicate rows and null ids are scored like any other
    row, extra columns are ignored, and empty input produces an empty result.
    """
    if min(neighbours, max_examples // 2, max_example_bytes) < 1 or not emphasis >= 0:
        raise ValueError(
            "neighbours and limits must be positive, and the emphasis not negative"
        )
    spark = documents.sparkSession
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    keyed_df = texts_df.select(document_key().alias("key"), "text")
    with releasing_shuffles(spark):
        examples = sample_examples(texts_df, labels, max_examples, max_example_bytes)
        idf, oov_norms_df = _compute_corpus_statistics(keyed_df, examples.vocabulary)

    index = PerWorker(spark, partial(ExampleIndex, examples, idf, emphasis, neighbours))
    leave_one_out_df = spark.range(len(examples.ids)).mapInArrow(
        partial(_leave_one_out, index), _NEIGHBOURS_SCHEMA
    )
    intercept, clean_coef, toxic_coef = _calibrate(leave_one_out_df, examples)
    logit = (
        intercept
        + clean_coef * _log_votes(toxic=False)
        + toxic_coef * _log_votes(toxic=True)
    )
    prior = (examples.population[1] + 1) / (sum(examples.population) + 2)
    score = F.when(F.size("neighbours") > 0, 1 / (1 + F.exp(-logit))).otherwise(prior)

    norm_ratio = F.sqrt(
        F.col("mass") / (F.col("mass") + F.coalesce("unseen_mass", F.lit(0.0)))
    )
    rescaled_neighbours = F.transform(
        "neighbours", lambda x: x.withField("cosine", x.cosine * norm_ratio)
    )
    return (
        keyed_df.mapInArrow(partial(_search_neighbours, index), _NEIGHBOURS_SCHEMA)
        .join(oov_norms_df.hint("shuffle_hash"), "key", "left")
        .withColumn("neighbours", rescaled_neighbours)
        .select("key.doc_id", score.alias("score"), "terms", "neighbours")
    )


def _compute_corpus_statistics(
    keyed_df: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, DataFrame]:
    """Return the vocabulary's IDF values and each text's squared OOV norm (``unseen_mass``)."""
    broadcast_vocabulary = PerWorker(keyed_df.sparkSession, lambda: vocabulary)
    counts_df = materialize(
        keyed_df.mapInArrow(
            partial(_count_words, broadcast_vocabulary), _WORD_COUNTS_SCHEMA
        )
        .withColumn("unseen", F.transform("unseen", lambda word: F.xxhash64(word)))
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    docs_df = counts_df.where("key IS NOT NULL")
    idf = 1 + F.log((1 + docs_df.count()) / (1 + F.coalesce("holders", F.lit(1))))

    by_vocab_term = counts_df.select(F.inline(F.arrays_zip("seen", "holders"))).groupBy(
        "seen"
    )
    idf_table = (
        by_vocab_term.agg(F.sum("holders").alias("holders"))
        .select("seen", idf.alias("idf"))
        .toArrow()
    )

    oov_counts_df = docs_df.select("row_no", F.inline(F.arrays_zip("unseen", "counts")))
    oov_doc_freqs_df = (
        oov_counts_df.groupBy("unseen")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    # Sum as decimals so that the result does not depend on row order.
    squared_norm = F.sum((idf * idf).cast("decimal(18,12)") * F.col("counts")).cast(
        "double"
    )
    row_norms_df = (
        skew_join(
            oov_counts_df,
            oov_doc_freqs_df.hint("shuffle_hash"),
            ["unseen"],
            "left",
            by=["row_no"],
        )
        .groupBy("row_no")
        .agg(squared_norm.alias("unseen_mass"))
        .join(docs_df.select("row_no", "key").hint("shuffle_hash"), "row_no")
    )
    oov_norms_df = materialize(row_norms_df.drop("row_no").distinct())
    return idf_table.sort_by("seen")["idf"].to_numpy(), oov_norms_df


def _split_text_batches(batches: Batches) -> Batches:
    """Yield small batches, since a worker holds both the index and a batch's words in memory."""
    for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
        yield batch
        pa.default_memory_pool().release_unused()


def _count_words(vocabulary: PerWorker[pa.Array], batches: Batches) -> Batches:
    """Yield each text's OOV word counts, then a row of per-task vocabulary document frequencies."""
    names = ["key", "unseen", "counts", "seen", "holders"]
    doc_freqs = None
    for batch in _split_text_batches(batches):
        rows, words = split_words(batch["text"])
        vocab_counts, oov_counts = count_terms(rows, words, vocabulary.get())
        batch_doc_freqs = np.bincount(
            vocab_counts.terms, minlength=len(vocabulary.get())
        )
        doc_freqs = (
            batch_doc_freqs if doc_freqs is None else doc_freqs + batch_doc_freqs
        )
        oov_arrays = [
            words.dictionary.take(oov_counts.terms).cast(pa.string()),
            oov_counts.counts,
        ]
        columns = [
            batch["key"],
            *(
                build_list_array(values, oov_counts.rows, len(batch))
                for values in oov_arrays
            ),
        ]
        yield pa.record_batch(
            [*columns, *[pa.nulls(len(batch), columns[-1].type)] * 2], names
        )
    if doc_freqs is not None:
        totals = [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]
        null_columns = [pa.nulls(1, column.type) for column in columns]
        yield pa.record_batch(
            [
                *null_columns,
                *(pa.array([values], null_columns[-1].type) for values in totals),
            ],
            names,
        )


class ExampleIndex:
    """Nearest-neighbour index over the labelled examples, using in-vocabulary words only."""

    def __init__(
        self,
        examples: LabelledExamples,
        idf: np.ndarray,
        emphasis: float,
        neighbours: int,
    ):
        self.examples, self._idf = examples, idf
        self._emphasis = emphasis
        self._neighbours = neighbours
        term_counts = examples.words
        toxic = examples.toxic
        # Per class: the number of examples and the document frequency of each word.
        self._sizes = np.bincount(toxic, minlength=2)[:, None]
        flat_indices = toxic[term_counts.rows] * len(idf) + term_counts.terms
        self._holders = np.bincount(flat_indices, minlength=2 * len(idf)).reshape(
            2, len(idf)
        )
        self._telling = _telling(self._holders, self._sizes)
        vectors, _ = self._vectors(
            len(toxic), term_counts, self._telling[term_counts.terms]
        )
        self.postings = BlockMaxIndex(vectors, len(idf), toxic)

    def nearest(self, keys: pa.Array, term_counts: TermCounts) -> pa.RecordBatch:
        """Return each text's squared vector norm (``mass``), indicative words and neighbours."""
        return self._found(
            keys, term_counts, self._telling[term_counts.terms], np.full(len(keys), -1)
        )

    def nearest_others(self, start: int, end: int) -> pa.RecordBatch:
        """Run a leave-one-out ``nearest`` for the examples in ``[start, end)``.

        Each example is excluded from its own neighbours and from its indicator strengths.
        """
        ids, toxic, _, term_counts, _ = self.examples
        term_counts = _slice_term_counts(term_counts, start, end)
        is_own_class = np.arange(2)[:, None] == toxic[start:end][term_counts.rows]
        strengths = _telling(
            self._holders[:, term_counts.terms] - is_own_class,
            self._sizes - is_own_class,
        )
        keys = pa.StructArray.from_arrays([ids[start:end]] * 2, ["doc_id", "digest"])
        return self._found(keys, term_counts, strengths, np.arange(start, end))

    def _found(
        self,
        keys: pa.Array,
        term_counts: TermCounts,
        strengths: np.ndarray,
        excluded_indices: np.ndarray,
    ) -> pa.RecordBatch:
        vectors, squared_norms = self._vectors(len(keys), term_counts, strengths)
        candidates = self.postings.nearest(vectors, self._neighbours + 1)
        rows, matches, cosines = (
            column[candidates[1] != excluded_indices[candidates[0]]]
            for column in candidates
        )
        in_top_k = np.arange(len(rows)) - rows.searchsorted(rows) < self._neighbours
        ids, toxic, vocabulary, *_ = self.examples
        neighbours = pa.StructArray.from_arrays(
            [ids[matches[in_top_k]], toxic[matches[in_top_k]], cosines[in_top_k]],
            ["doc_id", "toxic", "cosine"],
        )
        indicative = term_counts.where(strengths > 0)
        terms = build_list_array(
            vocabulary.take(indicative.terms).cast(pa.string()),
            indicative.rows,
            len(keys),
        )
        columns = [
            keys,
            squared_norms,
            terms,
            build_list_array(neighbours, rows[in_top_k], len(keys)),
        ]
        return pa.record_batch(columns, ["key", "mass", "terms", "neighbours"])

    def _vectors(
        self, num_texts: int, term_counts: TermCounts, strengths: np.ndarray
    ) -> tuple[SparseVectors, np.ndarray]:
        # Compute in place to save memory, as the examples have about a million weights.
        weights = 1 + self._emphasis * strengths
        weights *= self._idf[term_counts.terms]
        weights *= np.sqrt(term_counts.counts)
        squared_norms = np.bincount(term_counts.rows, weights**2, num_texts).astype(
            float
        )
        weights *= 2**_PLACES
        weights /= np.sqrt(squared_norms)[term_counts.rows]
        np.ceil(weights, out=weights)
        weights /= 2**_PLACES
        return (
            SparseVectors(num_texts, term_counts.rows, term_counts.terms, weights),
            squared_norms,
        )


def _telling(doc_freqs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each word's indicator strength, from 0 to 1, based on its lift and a G-test.

    Row 0 of each input is for the clean class and row 1 is for the toxic class.
    """

    def sum_xlogx(*counts: np.ndarray) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    absent_counts = class_sizes - doc_freqs
    marginal_term = sum_xlogx(
        *class_sizes, doc_freqs.sum(axis=0), absent_counts.sum(axis=0)
    )
    g_statistic = 2 * (
        sum_xlogx(*doc_freqs, *absent_counts, class_sizes.sum(axis=0)) - marginal_term
    )
    exceeds_min_lift = (
        doc_freqs[1] * class_sizes[0] > _MIN_LIFT * doc_freqs[0] * class_sizes[1]
    )
    return exceeds_min_lift * np.interp(g_statistic, _EVIDENCE, (0, 1))


def _slice_term_counts(term_counts: TermCounts, start: int, end: int) -> TermCounts:
    sliced = term_counts.where(slice(*term_counts.rows.searchsorted([start, end])))
    return sliced._replace(rows=sliced.rows - start)


def _search_neighbours(index: PerWorker[ExampleIndex], batches: Batches) -> Batches:
    for batch in _split_text_batches(batches):
        term_counts, _ = count_terms(
            *split_words(batch["text"]), index.get().examples.vocabulary
        )
        for start in range(0, len(batch), _TEXTS_AT_ONCE):
            end = start + _TEXTS_AT_ONCE
            yield index.get().nearest(
                batch["key"][start:end], _slice_term_counts(term_counts, start, end)
            )


def _leave_one_out(index: PerWorker[ExampleIndex], numbers: Batches) -> Batches:
    for batch in filter(len, numbers):
        end = batch["id"][-1].as_py() + 1
        for start in range(batch["id"][0].as_py(), end, _TEXTS_AT_ONCE):
            yield index.get().nearest_others(start, min(start + _TEXTS_AT_ONCE, end))


def _log_votes(toxic: bool) -> Column:
    def add_vote(acc: Column, neighbour: Column) -> Column:
        weight = 1 / (1 - neighbour["cosine"] + _MIN_DISTANCE)
        return acc + F.when(neighbour["toxic"] == toxic, weight).otherwise(0.0)

    return F.log1p(F.aggregate("neighbours", F.lit(0.0), add_vote))


def _calibrate(leave_one_out_df: DataFrame, examples: LabelledExamples) -> list[float]:
    """Fit a logistic regression, returning the intercept and the clean and toxic vote coefficients.

    Uses Newton's method with Platt's smoothed targets, which keep the coefficients finite. Each
    class is weighted by its proportion of all labels rather than of the sample.
    """
    votes_df = leave_one_out_df.select(
        "key.doc_id", _log_votes(toxic=False), _log_votes(toxic=True)
    )
    features = np.array([(1, *row[1:]) for row in sorted(votes_df.collect())]).reshape(
        -1, 3
    )
    labels = examples.toxic.astype(int)
    class_sizes = np.bincount(labels, minlength=2)
    population = np.array(examples.population)
    targets = (labels * class_sizes[labels] + 1) / (class_sizes[labels] + 2)
    sample_weights = (
        population[labels] / class_sizes[labels] * len(labels) / population.sum()
    )

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        penalty = _RIDGE_PENALTY * coefs @ coefs / 2
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    coefs = np.zeros(3)
    for _ in range(30):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(3)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + _RIDGE_PENALTY * coefs
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 4**damping for damping in range(4)), key=loss)
    return coefs.tolist()
