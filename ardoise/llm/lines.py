"""Line-level deduplication: remove boilerplate lines that appear in many documents.

1. Map each line that meets the minimum length to a 128-bit hash, its document and its line number.
2. Range-partition and sort by hash, document id (descending) and line number. Partitioning on the
   full sort key spreads a very frequent line across many tasks.
3. Scan each partition as a stream. The first document for a hash keeps its lines, and the others
   drop theirs once the document count reaches the threshold. Only the first few documents of the
   two boundary hashes depend on other partitions; they are resolved in a second pass.
4. Return a run-length encoded keep bitmap per document instead of text. A document with no dropped
   lines has no bitmap, and its text is not shuffled for the join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ardoise.llm.batches import Batches
from ardoise.llm.columns import KEY_TYPE, document_key, ascii_lower, let, rewrite_texts
from ardoise.operators.core.joins import bloom_left_join
from ardoise.sources.scratch import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5

# Whitespace trimmed from both ends of a line before comparison.
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["high", "low"]
_LINE_STATUS_SCHEMA = "high long, low long, doc_id long, digest long, line_no int, holder long, settled boolean"


def compute_keep_bitmaps(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id`` and a keep bitmap (``flips``) for each row, without shuffling any text.

    The bitmap starts in the "keep" state, and ``flips`` lists the zero-based line numbers at which
    it toggles: ``[2, 4]`` drops the third and fourth lines, and an empty list drops nothing.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_chars`` characters that appears in at least ``min_documents`` documents is kept only in
    the document with the largest id, which keeps every occurrence.

    A null or empty text counts as one empty line, and text length is unlimited. Duplicate rows
    count as one document and get the same bitmap. Different texts with the same id are separate
    documents, with ties broken by text hash. A null id is treated as the smallest. Extra columns
    are ignored, and empty input produces an empty result.
    """
    keys = documents.select("doc_id", document_key().alias("key"))
    return _add_flips(keys, documents, min_chars, min_documents).drop("key")


def mark_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Add the ``flips`` column from ``compute_keep_bitmaps``, replacing any existing one."""
    rows = documents.drop("flips").select(
        F.struct("*").alias("row"), document_key().alias("key")
    )
    return _add_flips(rows, documents, min_chars, min_documents).select(
        "row.*", "flips"
    )


def remove_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the lines that ``compute_keep_bitmaps`` marks as dropped.

    Every row is kept, even if its text becomes empty. Null texts and other columns are unchanged.
    """
    mark_lines = partial(
        mark_repeated_lines, min_chars=min_chars, min_documents=min_documents
    )
    return rewrite_texts(
        documents, mark_lines, F.when(F.size("flips") > 0, remaining_text())
    )


def split_text_lines() -> Column:
    """Split ``text`` into an array of lines."""
    return F.split(F.coalesce("text", F.lit("")), "\n")


def count_dropped_lines() -> Column:
    """Count the lines dropped by the ``flips`` bitmap."""
    signed_flips = F.transform(
        "flips", lambda flip, i: F.when(i % 2 == 0, -flip).otherwise(flip)
    )
    return F.aggregate(
        signed_flips, F.lit(0).cast("long"), lambda acc, flip: acc + flip
    )


def remaining_text() -> Column:
    """Rebuild ``text`` from its kept lines, given the output of ``mark_repeated_lines``."""

    def join_kept_lines(lines: Column) -> Column:
        def slice_run(run_index: Column) -> Column:
            start = F.coalesce(F.get("flips", 2 * run_index - 1), F.lit(0))
            end = F.coalesce(F.get("flips", 2 * run_index), F.size(lines))
            return F.slice(lines, start + 1, end - start)

        run_indices = F.sequence(F.lit(0), F.shiftright(F.size("flips"), 1))
        return F.array_join(F.flatten(F.transform(run_indices, slice_run)), "\n")

    full_text = F.coalesce("text", F.lit(""))
    return F.when(F.size("flips") == 0, full_text).otherwise(
        let(split_text_lines(), join_kept_lines)
    )


def _add_flips(
    keyed_df: DataFrame, documents: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    if min_documents < 1:
        raise ValueError(f"min_documents must be positive, not {min_documents}")
    dropped_lines = _find_dropped_lines(
        materialize(_hash_lines(documents, min_chars)), min_documents
    )
    # The bitmap flips at every transition between a kept line and a dropped line.
    dropped = F.col("dropped")
    shifted = F.transform("dropped", lambda line_no: line_no + 1)
    flips = F.sort_array(
        F.concat(F.array_except(dropped, shifted), F.array_except(shifted, dropped))
    )
    bitmaps = materialize(
        dropped_lines.groupBy(F.struct("doc_id", "digest").cast(KEY_TYPE).alias("key"))
        .agg(F.collect_set("line_no").alias("dropped"))
        .select("key", flips.alias("flips"))
    )
    return bloom_left_join(keyed_df, bitmaps, ["key"]).withColumn(
        "flips", F.coalesce("flips", F.array())
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    line = F.col("line")
    return (
        documents.select(document_key().alias("key"), "text")
        .select("key", F.posexplode_outer(split_text_lines()).alias("line_no", "line"))
        .withColumn("line", F.btrim(line, F.lit(_ASCII_WHITESPACE)))
        .withColumn("chars", F.length(line))
        .where(F.col("chars") >= min_chars)
        .withColumn("line", ascii_lower(line))
        .select(
            *(F.xxhash64(F.lit(name), line).alias(name) for name in _HASH_COLUMNS),
            "key.*",
            "line_no",
        )
    )


def _find_dropped_lines(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    doc_order = [F.desc_nulls_last("doc_id"), F.col("digest")]
    sort_keys = [*_HASH_COLUMNS, *doc_order, "line_no"]
    line_status = materialize(
        line_hashes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("holder", F.xxhash64("doc_id", "digest"))
        .mapInArrow(partial(_scan_sorted_range, min_documents), _LINE_STATUS_SCHEMA)
    )
    # At most ``min_documents`` documents per hash and partition are unresolved, bounding the window.
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    boundary_drops = (
        line_status.where("NOT settled")
        .withColumn("place", F.dense_rank().over(hash_window.orderBy(*doc_order)))
        .withColumn("holders", F.max("place").over(hash_window))
        .where((F.col("place") > 1) & (F.col("holders") >= min_documents))
    )
    return line_status.where("settled").unionByName(
        boundary_drops.select(line_status.columns)
    )


def _scan_sorted_range(min_documents: int, batches: Batches) -> Batches:
    """Yield a sorted partition's confirmed drops (``settled``), then its unresolved boundary lines."""
    unresolved, first_hash = [], None
    for batch in filter(len, batches):
        lines = pa.concat_batches([*unresolved, batch])
        hashes = np.column_stack([lines[name] for name in _HASH_COLUMNS])
        first_hash = hashes[0] if first_hash is None else first_hash
        is_new_hash = _run_start_mask(hashes[:, 0]) | _run_start_mask(hashes[:, 1])
        is_new_doc = is_new_hash | _run_start_mask(lines["holder"].to_numpy())
        is_new_line = is_new_doc | _run_start_mask(lines["line_no"].to_numpy())

        run_ids = is_new_hash.cumsum() - 1
        cumulative_docs = is_new_doc.cumsum()
        doc_rank = cumulative_docs - cumulative_docs[is_new_hash][run_ids]
        is_frequent = np.bincount(run_ids[is_new_doc])[run_ids] >= min_documents
        is_boundary = (run_ids == run_ids[-1]) | (hashes == first_hash).all(axis=1)
        is_unresolved = is_boundary & (doc_rank < min_documents)

        unresolved = [lines.filter(is_new_line & is_unresolved)]
        yield _add_settled_flag(
            lines.filter(is_new_line & ~is_unresolved & is_frequent & (doc_rank > 0)),
            True,
        )
    yield from (_add_settled_flag(lines, False) for lines in unresolved)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _add_settled_flag(lines: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return lines.append_column("settled", pa.repeat(settled, len(lines)))
