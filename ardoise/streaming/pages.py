"""Streaming job that incrementally assembles statement pages as their words arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ardoise.operators.core.joins import scan_filter
from ardoise.operators.lines import (
    PAGE_KEYS,
    STATEMENT_KEYS,
    assemble_pages,
    with_line_top,
)
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Store, Upsert
from ardoise.sources.tables import STATEMENT_WORDS, Table
from ardoise.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_available_batches,
    commit_stream_state,
)

STATEMENT_PAGES = Table(
    "statement_pages",
    "statement_id bigint, page_no int, word_count bigint, line_count bigint, page_text string,"
    " placed array<struct<line_top: bigint, word_no: int, word: string>>",
    key=("statement_id", "page_no"),
)


def read_stored_words(store: Store, words: DataFrame) -> DataFrame:
    """Read the stored words of the pages in ``words``, pruning other statements from the scan."""
    page_keys = materialize(words.select(*PAGE_KEYS).distinct())
    statement_filter = scan_filter(
        page_keys.select(*STATEMENT_KEYS).distinct()
    ).condition
    stored_pages = (
        store.snapshot(STATEMENT_PAGES).lookup(page_keys).where(statement_filter)
    )
    return stored_pages.select(*PAGE_KEYS, F.inline("placed"))


def merge_words(store: Store, words: DataFrame) -> None:
    """Reassemble and upsert every page affected by a batch of words."""
    positioned_words = with_line_top(words)
    if store.exists(STATEMENT_PAGES):
        positioned_words = positioned_words.unionByName(read_stored_words(store, words))
    commit_stream_state(
        store, Upsert(STATEMENT_PAGES, assemble_pages(positioned_words))
    )


def stream_page_assembly(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep the text of each statement page up to date, handling late and duplicate words.

    Words can arrive arbitrarily late, so no page is ever final. The query is stateless: each batch
    reads the affected pages back from the table.
    """
    store = Store(spark, data_dir, store_dir)
    word_stream = read_table_stream(store, STATEMENT_WORDS, files_per_batch)
    run_available_batches(
        store, "page_assembly", word_stream, lambda words: merge_words(store, words)
    )
    return store.read(STATEMENT_PAGES).drop("placed")
