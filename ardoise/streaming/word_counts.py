"""Streaming state that detects new words in a statement without storing the words themselves.

The state holds a bitmap per delivery and block of pages, with one bit per word. That is enough to
count each word exactly once, even if it is duplicated or late, and to emit nothing for a delivery
with no new words. Each task pre-aggregates its words into bitmaps before the shuffle, and a long
statement spans many blocks, so no single task processes all of it.

The state is managed by a regular streaming aggregation. A stateful processor would exchange several
messages with Python per block, which costs more than reading the block's words.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``page_count`` counts non-empty pages numbered 1 or higher; ``files`` lists the words' source files.
BLOCK_COUNTS_SCHEMA = (
    "statement_id bigint, block int, word_count bigint, page_count bigint, last_page int,"
    " files array<string>"
)

# A block spans 2**_BLOCK_BITS pages. A *cell* id packs the page number into its high bits and the
# index of a run of 64 word numbers into its low _RUN_BITS bits.
_BLOCK_BITS, _RUN_BITS = 7, 32
_BLOCK_KEY = ["statement_id", "block"]
_BITMAP_SCHEMA = "cells array<bigint>, masks array<bigint>"
# Number of blocks converted to Python objects at a time.
_BLOCKS_PER_CHUNK = 256


def stream_block_counts(words: DataFrame) -> DataFrame:
    """Emit a ``BLOCK_COUNTS_SCHEMA`` row for each block that gains words in a file stream batch."""
    word_bits = words.selectExpr(
        "statement_id",
        f"shiftright(page_no, {_BLOCK_BITS}) AS block",
        "_metadata.file_path AS file",
        f"shiftleft(bigint(page_no), {_RUN_BITS}) + shiftrightunsigned(word_no, 6) AS cell",
        "shiftleft(1L, word_no & 63) AS bit",
    )
    # The timestamp identifies the batch: it is the same for all rows and is stable across replays.
    batch_timestamp = F.unix_micros(F.current_timestamp()).alias("batch")
    return (
        word_bits.mapInArrow(
            _build_bitmaps,
            f"statement_id bigint, block int, file string, {_BITMAP_SCHEMA}",
        )
        .select(
            *_BLOCK_KEY,
            F.struct(batch_timestamp, "file", "cells", "masks").alias("delivery"),
        )
        .groupBy(*_BLOCK_KEY)
        .agg(F.collect_list("delivery").alias("deliveries"))
        .select("*", batch_timestamp)
        .mapInArrow(_count_blocks, BLOCK_COUNTS_SCHEMA)
    )


def _build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    delivery_key = [*_BLOCK_KEY, "file"]
    for batch in batches:
        distinct_words = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        cells = distinct_words.group_by(
            [*delivery_key, "cell"], use_threads=False
        ).aggregate([("bit", "sum")])
        list_aggs = [("cell", "list"), ("bit_sum", "list")]
        blocks = cells.group_by(delivery_key, use_threads=False).aggregate(list_aggs)
        yield from blocks.rename_columns([*delivery_key, "cells", "masks"]).to_batches()


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [
        pa.int64(),
        pa.int32(),
        pa.int64(),
        pa.int64(),
        pa.int32(),
        pa.list_(pa.string()),
    ]
    schema = pa.schema(
        zip([*_BLOCK_KEY, "word_count", "page_count", "last_page", "files"], types)
    )
    for batch in batches:
        for start in range(0, len(batch), _BLOCKS_PER_CHUNK):
            counts = map(
                _count_block_if_updated,
                batch.slice(start, _BLOCKS_PER_CHUNK).to_pylist(),
            )
            yield pa.RecordBatch.from_pylist(list(filter(None, counts)), schema)


def _count_block_if_updated(block: dict) -> dict | None:
    cell_masks = {}
    files = set()
    has_new_words = False
    for delivery in sorted(
        block["deliveries"], key=lambda d: d["batch"] == block["batch"]
    ):
        for cell, mask in zip(delivery["cells"], delivery["masks"]):
            if mask & ~cell_masks.get(cell, 0):
                cell_masks[cell] = cell_masks.get(cell, 0) | mask
                files.add(delivery["file"])
                has_new_words = delivery["batch"] == block["batch"]
    if not has_new_words:
        return None
    pages = {cell >> _RUN_BITS for cell in cell_masks}
    return {name: block[name] for name in _BLOCK_KEY} | {
        "word_count": sum((mask % 2**64).bit_count() for mask in cell_masks.values()),
        "page_count": sum(page >= 1 for page in pages),
        "last_page": max(pages),
        "files": sorted(files),
    }
