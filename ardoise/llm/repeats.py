"""Exact substring deduplication using a suffix array sharded by content.

1. Every window of ``min_bytes`` bytes has an *anchor* (a minimizer): the minimum hash of its short
   substrings. Equal windows have equal anchors. Consecutive windows with the same anchor form a
   *fragment*.
2. Only anchors are counted across the whole corpus. A fragment whose anchor occurs once cannot
   contain a repeat, so most text is filtered out at this stage.
3. The fragments of an anchor form a *shard*. A task builds the enhanced suffix array of one shard,
   or of several small ones, and scans it for maximal repeats and all their occurrences (see
   ``suffix_array``).
4. A skewed anchor with too many fragments is salted across several shards. Each of those also emits
   a 128-bit digest of every distinct window, and an aggregation matches the digests across shards.

A fragment is shorter than two windows. This bounds the work on any input, and means that a longer
passage is found as a chain of overlapping repeats.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ardoise.llm.columns import KEY_TYPE, document_key, let, rewrite_texts, text_bytes
from ardoise.llm.fragments import (
    MATCH_SCHEMA,
    FRAGMENT_SCHEMA,
    RepeatSearchConfig,
    list_fragments,
    scan_shards,
)
from ardoise.operators.core.bloom import apply_bloom_filter
from ardoise.operators.core.joins import repartition_for_fan_out, skew_join
from ardoise.sources.scratch import materialize, materialize_result, releasing_shuffles

MIN_BYTES = 400
# A passage has more than 50 words. At four bytes per word including the space, even a passage of
# short words is longer than this window.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 200
SHARD_FRAGMENTS = 4096


def find_repeat_groups(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_fragments: int = SHARD_FRAGMENTS,
) -> DataFrame:
    """Return each occurrence of a repeated passage: ``group_id``, ``length``, ``doc_id``, ``start``.

    Maximal repeats from the shards are merged when they overlap and have the same occurrences. A
    passage can therefore end early, or be split into two groups, when other texts share a long part
    of it. Lengths and offsets are in bytes. Edge cases are handled as in ``mark_repeats``.
    """
    raw_matches = _find_repeats(
        documents, RepeatSearchConfig(min_bytes, listing=True), shard_fragments
    )
    matches = materialize(raw_matches.drop("occurrences").distinct())
    salt_columns = ["doc_id", "start"]
    first_start = F.min(F.struct("doc_id", "digest", "start"))["start"].alias("first")
    first_occurrences = materialize(matches.groupBy("repeat_id").agg(first_start))
    # Segments of a passage occur in the same texts, at equal offsets from their first occurrence.
    offset_hashes = (
        F.expr(f"xxhash64({seed}, doc_id, digest, start - first)") for seed in range(2)
    )
    segments = (
        skew_join(matches, first_occurrences, ["repeat_id"], by=salt_columns)
        .groupBy("repeat_id", "first", F.expr("first + length AS end"))
        .agg(
            F.array(
                *(
                    F.sum(offset_hash.cast("decimal(28)"))
                    for offset_hash in offset_hashes
                )
            ).alias("pattern")
        )
    )
    pattern_window = Window.partitionBy("pattern").orderBy("first", "end")
    prev_max_end = F.max("end").over(
        pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = (
        segments.withColumn("after_gap", F.col("first") > prev_max_end)
        .withColumn("passage", F.count_if("after_gap").over(pattern_window))
        .groupBy("pattern", "passage")
        .agg(
            F.min_by("repeat_id", F.struct("first", "end")).alias("repeat_id"),
            (F.max("end") - F.min("first")).alias("length"),
        )
    )
    return skew_join(
        matches.drop("length"), passages, ["repeat_id"], by=salt_columns
    ).selectExpr("hex(repeat_id) AS group_id", "length", "doc_id", "start")


def mark_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_fragments: int = SHARD_FRAGMENTS,
) -> DataFrame:
    """Add ``spans``: the maximal runs (``start``, ``end``) of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs at another
    position, in the same text or a different one. All occurrences are marked, including the first.
    Null, empty and short texts have no spans. Duplicate rows count as repeats of each other, with
    or without an id. An existing ``spans`` column is replaced, and empty input gives empty output.
    """
    runs = _collect_runs(documents, RepeatSearchConfig(min_bytes), shard_fragments)
    return _add_run_columns(documents, {"runs": runs}, spans=_merge_runs(F.col("runs")))


def mark_repeats_and_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    passage_bytes: int = PASSAGE_BYTES,
    passage_words: int = PASSAGE_WORDS,
    shard_fragments: int = SHARD_FRAGMENTS,
) -> DataFrame:
    """Add ``spans`` as in ``mark_repeats``, plus the ``passages`` shared with other documents.

    A passage (``start``, ``end``) is a maximal run of at least ``passage_words`` words in which
    every byte lies in a substring of ``passage_bytes`` bytes that also occurs in another document.
    It references the repeat group it starts with: ``group_id`` is the digest of its first
    ``passage_bytes`` bytes, and ``occurrences`` is how often those bytes occur across all texts.

    For passages, rows with the same id and text count as one document. Other edge cases are handled
    as in ``mark_repeats``, and an existing ``passages`` column is also replaced.
    """
    cross_doc_search = RepeatSearchConfig(passage_bytes, across_documents=True)
    runs_by_column = {
        "runs": _collect_runs(
            documents, RepeatSearchConfig(min_bytes), shard_fragments
        ),
        "shared": _collect_runs(
            documents, cross_doc_search, shard_fragments, "repeat_id", "occurrences"
        ),
    }

    def get_group_fields(run: Column) -> list[Column]:
        return [
            F.hex(run["repeat_id"]).alias("group_id"),
            run["occurrences"].alias("occurrences"),
        ]

    def build_passages(data: Column) -> Column:
        spans = _merge_runs(F.col("shared"), get_group_fields)
        return F.filter(spans, lambda span: _word_count(data, span) >= passage_words)

    return _add_run_columns(
        documents,
        runs_by_column,
        spans=_merge_runs(F.col("runs")),
        passages=let(_row_bytes(), build_passages),
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_fragments: int = SHARD_FRAGMENTS,
) -> DataFrame:
    """Remove the spans found by ``mark_repeats``, and any character split by a span boundary.

    All rows are kept, even if their text becomes empty. Null texts and other columns are unchanged.
    """
    return _remove_spans(
        documents, lambda texts: mark_repeats(texts, min_bytes, shard_fragments)
    )


def remove_passages(
    documents: DataFrame,
    *,
    passage_bytes: int = PASSAGE_BYTES,
    passage_words: int = PASSAGE_WORDS,
    shard_fragments: int = SHARD_FRAGMENTS,
) -> DataFrame:
    """Like ``remove_repeats``, but with a window short enough to detect any passage over 50 words.

    A window this short also matches common phrases, so a repeated run is removed only if it has at
    least ``passage_words`` words or is at least twice the window length. The second condition
    covers scripts written without spaces.
    """

    def filter_long_spans(data: Column) -> Column:
        return F.filter(
            "spans",
            lambda span: (span["end"] - span["start"] >= 2 * passage_bytes)
            | (_word_count(data, span) >= passage_words),
        )

    def mark_passages(texts: DataFrame) -> DataFrame:
        marked = mark_repeats(texts, passage_bytes, shard_fragments)
        return marked.withColumn("spans", let(text_bytes(), filter_long_spans))

    return _remove_spans(documents, mark_passages)


def _remove_spans(
    documents: DataFrame, mark_spans: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    remaining_text = remaining_bytes(whole_characters=True).cast("string")
    return rewrite_texts(
        documents, mark_spans, F.when(F.size("spans") > 0, remaining_text)
    )


def _collect_runs(
    documents: DataFrame,
    search: RepeatSearchConfig,
    shard_fragments: int,
    *extra_fields: str,
) -> DataFrame:
    """Return one row per document with repeats: its ``key`` and a ``found`` array of its runs."""
    run = F.struct(
        "start", (F.col("start") + F.col("length")).alias("end"), *extra_fields
    )
    matches = _find_repeats(documents, search, shard_fragments)
    key = F.struct("doc_id", "digest").cast(KEY_TYPE)
    return matches.groupBy(key.alias("key")).agg(F.collect_set(run).alias("found"))


def _add_run_columns(
    documents: DataFrame, runs_by_column: dict[str, DataFrame], **new_columns: Column
) -> DataFrame:
    """Add columns derived from each document's ``row`` struct and its arrays of runs."""
    rows = documents.drop(*new_columns).select(
        F.struct("*").alias("row"), document_key().alias("key")
    )
    for name, runs in runs_by_column.items():
        # Use a shuffle hash join to avoid sorting the texts.
        rows = rows.join(runs.hint("shuffle_hash"), "key", "left")
        rows = rows.withColumn(name, F.coalesce("found", F.array())).drop("found")
    return rows.withColumns(new_columns).select("row.*", *new_columns)


def _row_bytes() -> Column:
    return F.col("row.text").cast("binary")


def _word_count(data: Column, span: Column) -> Column:
    text = _slice_bytes(data, span["start"], span["end"] - span["start"]).cast("string")
    return F.regexp_count(text, F.lit(r"\S+"))


def remaining_bytes(whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside its ``spans``, given the output of ``mark_repeats``."""

    def concat_gaps(data: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _snap_to_char_boundary(data, start, 1)
                end = _snap_to_char_boundary(data, end, -1)
            return _slice_bytes(data, start, end - start).cast("string")

        gap_starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
        gap_ends = F.concat(F.col("spans.start"), F.array(F.length(data)))
        return F.concat_ws("", F.zip_with(gap_starts, gap_ends, slice_gap)).cast(
            "binary"
        )

    return let(text_bytes(), concat_gaps)


def _slice_bytes(data: Column, offset: Column, length: Column) -> Column:
    return F.substring(data, (offset + 1).cast("int"), length.cast("int"))


def _snap_to_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""
    candidates = [offset + step * distance for distance in range(4)]
    continuation_flags = (
        _slice_bytes(data, pos, F.lit(1)).between(b"\x80", b"\xbf")
        for pos in candidates
    )
    return F.coalesce(
        *(
            F.when(~is_continuation, pos)
            for pos, is_continuation in zip(candidates, continuation_flags)
        ),
        offset,
    )


def _merge_runs(
    runs: Column, get_extra_fields: Callable[[Column], list[Column]] = lambda run: []
) -> Column:
    """Merge overlapping or adjacent runs into spans.

    Starts and ends are sorted independently, and a gap occurs wherever a start exceeds the previous
    end. ``get_extra_fields`` derives additional span fields from the first run in the span.
    """

    def build_span(first_run: Column, end: Column) -> Column:
        return F.struct(
            first_run["start"].alias("start"),
            end.alias("end"),
            *get_extra_fields(first_run),
        )

    def build_spans(sorted_runs: Column, ends: Column) -> Column:
        def is_span_end(end: Column, i: Column) -> Column:
            return end < F.coalesce(F.get(sorted_runs, i + 1)["start"], end + 1)

        first_runs = F.filter(
            sorted_runs, lambda run, i: (i == 0) | (run.start > F.get(ends, i - 1))
        )
        return F.zip_with(first_runs, F.filter(ends, is_span_end), build_span)

    return let(
        F.sort_array(runs),
        lambda sorted_runs: let(
            F.sort_array(runs["end"]), lambda ends: build_spans(sorted_runs, ends)
        ),
    )


def _find_repeats(
    documents: DataFrame, search: RepeatSearchConfig, shard_fragments: int
) -> DataFrame:
    """Return the location of each repeat, with its group's ``repeat_id`` and ``occurrences``."""
    if min(search.min_bytes, shard_fragments) < 1:
        raise ValueError("min_bytes and shard_fragments must be positive")
    # Fetching the fragments shuffles the texts. Release that shuffle data, because the caller is
    # about to shuffle them again.
    with releasing_shuffles(documents.sparkSession):
        return materialize_result(_scan_corpus, documents, search, shard_fragments)


def _scan_corpus(
    documents: DataFrame, search: RepeatSearchConfig, shard_fragments: int
) -> DataFrame:
    texts = documents.where(F.octet_length("text") >= search.min_bytes).select(
        document_key().alias("key"), text_bytes().alias("data")
    )
    matches = materialize(
        repartition_for_fan_out(
            _find_shared_fragments(texts, search.min_bytes, shard_fragments),
            ["anchor", "shard"],
        )
        .sortWithinPartitions("anchor", "shard")
        .mapInArrow(partial(scan_shards, search), from_arrow_schema(MATCH_SCHEMA))
    )
    resolved_matches = matches.where("NOT is_split")
    split_matches = matches.where("is_split")
    if not split_matches.isEmpty():
        resolved_matches = resolved_matches.unionByName(
            _match_across_shards(split_matches, search)
        )
    return resolved_matches.drop("confirmed", "is_split")


def _match_across_shards(matches: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    source_hash = F.xxhash64(*search.holder)
    is_repeated = F.bool_or("confirmed") | (F.min(source_hash) != F.max(source_hash))
    totals = matches.groupBy("repeat_id").agg(
        F.sum("occurrences").alias("occurrences"), is_repeated.alias("recurs")
    )
    repeats = materialize(totals.where("recurs").drop("recurs"))
    candidates = apply_bloom_filter(matches.drop("occurrences"), repeats, ["repeat_id"])
    return skew_join(candidates, repeats, ["repeat_id"], by=["doc_id", "start"])


def _find_shared_fragments(
    texts: DataFrame, min_bytes: int, shard_fragments: int
) -> DataFrame:
    """Return the fragments whose anchor occurs more than once, with their shard and bytes."""
    fragments = materialize(
        texts.mapInArrow(partial(list_fragments, min_bytes), FRAGMENT_SCHEMA)
    )
    shared_anchors = materialize(
        fragments.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
        .select("anchor", F.ceil(F.col("uses") / shard_fragments).alias("shards"))
    )
    fragments_by_doc = materialize(
        skew_join(
            apply_bloom_filter(fragments, shared_anchors, ["anchor"]),
            shared_anchors,
            ["anchor"],
            by=["key", "start"],
        )
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("anchor", "shards", "start", "length")).alias(
                "wanted"
            )
        )
    )

    def extract_fragment(fragment: Column) -> Column:
        start = fragment["start"]
        n_shards = fragment["shards"]
        return F.struct(
            fragment["anchor"].alias("anchor"),
            F.pmod(F.xxhash64("key", start), n_shards).alias("shard"),
            (n_shards > 1).alias("is_split"),
            _slice_bytes(F.col("data"), start, fragment["length"]).alias("data"),
            F.col("key.doc_id").alias("doc_id"),
            F.col("key.digest").alias("digest"),
            start.alias("start"),
        )

    matched_texts = apply_bloom_filter(texts, fragments_by_doc, ["key"]).join(
        fragments_by_doc.hint("shuffle_hash"), "key"
    )
    return matched_texts.select(F.inline_outer(F.transform("wanted", extract_fragment)))
