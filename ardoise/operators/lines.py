"""Assemble a statement's positioned words into lines and pages of text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ardoise.operators.core.blocks import BLOCK_COLUMN, assign_blocks, row_number, scan

STATEMENT_KEYS = ["statement_id"]
PAGE_KEYS = ["statement_id", "page_no"]
READING_ORDER = ["page_no", "line_top"]

# A page has at most a few hundred line positions, which bounds the line count of a block of pages.
_LINES_PER_PAGE = 512


def _line_top() -> Column:
    return F.rint("top_pos").cast("bigint").alias("line_top")


def _collect_line_fragments(words: DataFrame) -> DataFrame:
    """Collect each line's distinct words, in order, within each Arrow batch and without a shuffle.

    Using ``collect_set`` instead would sort and spill all the words in a task.
    """
    line_keys = [*PAGE_KEYS, "line_top"]

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def get_change_mask(values: pa.Array) -> np.ndarray:
        current, previous = values[1:], values[:-1]
        differs = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        return np.r_[True, differs.to_numpy(zero_copy_only=False)]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # A single sort serves both to deduplicate the words and to group them by line.
            sorted_batch = batch.sort_by(
                [(name, "ascending") for name in batch.column_names]
            )
            change_masks = [get_change_mask(column) for column in sorted_batch.columns]
            is_first_occurrence = np.any(change_masks, axis=0)
            deduplicated = sorted_batch.filter(is_first_occurrence)
            line_starts = np.flatnonzero(
                np.any(change_masks[: len(line_keys)], axis=0)[is_first_occurrence]
            )
            offsets = pa.array(np.r_[line_starts, len(deduplicated)], pa.int32())
            list_arrays = [
                pa.ListArray.from_arrays(offsets, deduplicated[name])
                for name in ("word_no", "word")
            ]
            key_batch = deduplicated.select(line_keys).take(line_starts)
            yield pa.record_batch(
                [*key_batch.columns, *list_arrays], [*line_keys, "word_nos", "words"]
            )

    line_words = with_line_top(words)
    dtypes = dict(line_words.dtypes)
    key_schema = ", ".join(f"{name} {dtypes[name]}" for name in line_keys)
    schema = f"{key_schema}, word_nos array<{dtypes['word_no']}>, words array<string>"
    return line_words.mapInArrow(aggregate_batches, schema)


def group_words_into_lines(words: DataFrame) -> DataFrame:
    """Return one row per line, partitioned into blocks of pages.

    Words belong to the same line if their distance from the top of the page rounds (half to even)
    to the same integer. Words are deduplicated and keep their extraction order.
    """
    keys = [*STATEMENT_KEYS, BLOCK_COLUMN, *READING_ORDER]
    line_window = Window.partitionBy(*keys).orderBy(F.lit(0))
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_words_expr = "arrays_zip(flatten(pieces.word_nos), flatten(pieces.words))"
    merged_words_expr = (
        f"transform(sort_array(array_distinct({numbered_words_expr})), it -> it['1'])"
    )
    # Downstream per-block windows reuse this shuffle and sort.
    return (
        assign_blocks(
            _collect_line_fragments(words), "page_no", stride=1 / _LINES_PER_PAGE
        )
        .repartition(*STATEMENT_KEYS, BLOCK_COLUMN)
        .select(
            "*",
            F.count("*").over(running_window).alias("piece_no"),
            F.collect_list(F.struct("word_nos", "words"))
            .over(full_window)
            .alias("pieces"),
        )
        .where("piece_no = 1")
        .withColumn(
            "words", F.expr(f"if(size(pieces) = 1, words, {merged_words_expr})")
        )
        .select(
            *keys,
            F.array_join("words", " ").alias("line_text"),
            F.size("words").cast("bigint").alias("word_count"),
        )
    )


def assemble_lines(words: DataFrame) -> DataFrame:
    """Return the lines of each statement, numbered from 1 in reading order."""
    numbered_lines = scan(
        group_words_into_lines(words),
        STATEMENT_KEYS,
        READING_ORDER,
        line_no=row_number(),
    )
    return numbered_lines.select(
        "statement_id", "line_no", *READING_ORDER, "line_text", "word_count"
    )


def with_line_top(words: DataFrame) -> DataFrame:
    """Replace each word's position with the ``line_top`` of its line."""
    return words.select(*PAGE_KEYS, _line_top(), "word_no", "word")


def assemble_pages(words: DataFrame) -> DataFrame:
    """Return the text of each page: its lines from top to bottom, joined by newlines.

    ``words`` must be the output of ``with_line_top``. The words are retained in the ``placed``
    column so that late-arriving words can be merged in.
    """
    sorted_words = F.sort_array(F.collect_set(F.struct("line_top", "word_no", "word")))
    line_tops = F.col("placed.line_top")
    page_text_expr = """array_join(transform(placed, (it, at) ->
        CASE WHEN at = 0 THEN '' WHEN placed[at - 1].line_top = it.line_top THEN ' ' ELSE '\\n' END
        || it.word
    ), '')"""
    return (
        words.groupBy(*PAGE_KEYS)
        .agg(sorted_words.alias("placed"))
        .select(
            *PAGE_KEYS,
            F.size("placed").cast("bigint").alias("word_count"),
            F.size(F.array_distinct(line_tops)).cast("bigint").alias("line_count"),
            F.expr(page_text_expr).alias("page_text"),
            "placed",
        )
    )
