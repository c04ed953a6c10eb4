"""Exact token counts using overlapping chunks.

Long documents are split into slightly overlapping chunks, which are distributed across the cluster
and encoded with offsets. Tokens near the edge of a chunk may be wrong, so adjacent chunks are
spliced at the first stable boundary (see ``encoder``) in their overlap, which both find
independently. If an overlap has no stable boundary, the earlier chunk is re-encoded with a larger
overlap until it reaches one or the end of the document.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.llm.batches import Batches, concat_ranges, split_batches
from ardoise.llm.columns import text_bytes
from ardoise.llm.encoder import BATCH_BYTES, Encoder, broadcast_encoder
from ardoise.llm.workers import PerWorker
from ardoise.operators.core.joins import repartition_for_fan_out
from ardoise.sources.scratch import materialize

CHUNK_BYTES = 32_768
OVERLAP_BYTES = 256

_OVERLAP_GROWTH_FACTOR = 16
# Number of preceding bytes needed to decide whether a position is a stable boundary.
_LOOK_BEHIND = 2
_PIECE_SCHEMA = (
    "doc_id long, row_no long, n_bytes long, seam long, aligned boolean,"
    " first_byte long, end_byte long, n_tokens long, ids array<int>"
)


def count_tokens(
    documents: DataFrame,
    tokenizer: str | None = None,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``documents``.

    Counts match those from encoding the whole text at once. Special tokens in the text count as one
    token each, and none are added. Null and empty texts have zero bytes and zero tokens. Null ids
    and duplicate rows are counted like any other row, extra columns are ignored, and empty input
    produces an empty result.
    """
    unsplit_df, spliced_df = _encode_and_splice(
        documents, tokenizer, chunk_bytes, overlap_bytes, keep_ids=False
    )
    covered_bytes = F.sum(F.col("end_byte") - F.col("first_byte"))
    n_tokens = F.when(covered_bytes == F.col("n_bytes"), F.sum("n_tokens")).otherwise(
        F.raise_error("neighbouring chunks were spliced at different boundaries")
    )
    totals_df = spliced_df.groupBy("row_no", "doc_id", "n_bytes").agg(
        n_tokens.alias("n_tokens")
    )
    return unsplit_df.select("doc_id", "n_bytes", "n_tokens").unionByName(
        totals_df.drop("row_no")
    )


def encode_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``first_byte``, ``end_byte`` and ``ids`` per piece.

    Concatenating a document's pieces in ``first_byte`` order gives the token ids of its whole text.
    A null or empty text produces one empty piece; other edge cases follow ``count_tokens``.
    """
    unsplit_df, spliced_df = _encode_and_splice(
        documents, tokenizer, chunk_bytes, overlap_bytes, keep_ids=True
    )
    pieces_df = unsplit_df.union(spliced_df)
    return pieces_df.where("n_tokens > 0 OR n_bytes = 0").select(
        "doc_id", "first_byte", "end_byte", "ids"
    )


def _encode_and_splice(
    documents: DataFrame,
    tokenizer: str | None,
    chunk_bytes: int,
    overlap_bytes: int,
    keep_ids: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded single-chunk texts (one piece each) and the pieces of longer texts."""
    if min(chunk_bytes, overlap_bytes) < 1:
        raise ValueError("chunk_bytes and overlap_bytes must be positive")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)
    encode = partial(_encode_chunks, encoder, chunk_bytes, keep_ids)
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        text_bytes().alias("data"),
    )
    is_long = F.col("n_bytes") > chunk_bytes
    short_df = texts_df.where(~is_long).selectExpr("*", "0L AS row_no", "0L AS seam")
    unsplit_df = short_df.mapInArrow(encode, _PIECE_SCHEMA)
    aligned_dfs = []
    # Ids may be null or duplicated, so add a surrogate key. Materializing keeps it stable on retry.
    long_df = materialize(
        texts_df.where(is_long).withColumn("row_no", F.monotonically_increasing_id())
    )

    chunk_starts = F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(chunk_bytes))
    pending_df = long_df.withColumn("seams", chunk_starts)
    while True:
        chunks_df = repartition_for_fan_out(
            _split_into_chunks(pending_df, chunk_bytes + overlap_bytes),
            ["row_no", "seam"],
        )
        encoded_df = materialize(chunks_df.mapInArrow(encode, _PIECE_SCHEMA))
        aligned_dfs.append(encoded_df.where("aligned"))
        unaligned_df = encoded_df.where("NOT aligned")
        if unaligned_df.isEmpty():
            return unsplit_df, reduce(DataFrame.union, aligned_dfs)
        retry_starts_df = unaligned_df.groupBy("row_no").agg(
            F.collect_set("seam").alias("seams")
        )
        pending_df = long_df.join(retry_starts_df, "row_no")
        overlap_bytes *= _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(texts_df: DataFrame, window_bytes: int) -> DataFrame:
    """Return one row per chunk start (``seam``), with the look-behind and next ``window_bytes``."""

    def slice_chunk(chunk_start):
        offset = F.greatest(chunk_start - _LOOK_BEHIND, F.lit(0))
        length = F.least(chunk_start + window_bytes, "n_bytes") - offset
        data = F.substring("data", (offset + 1).cast("int"), length.cast("int"))
        return F.struct(chunk_start.alias("seam"), data.alias("data"))

    return texts_df.select(
        "doc_id", "row_no", "n_bytes", F.inline_outer(F.transform("seams", slice_chunk))
    )


def _encode_chunks(
    encoder: PerWorker[Encoder], chunk_bytes: int, keep_ids: bool, batches: Batches
) -> Batches:
    """Encode chunks and trim their tokens to stable boundaries.

    Each chunk keeps the tokens from the first boundary at or after its start offset (``seam``) up
    to the first boundary at or after the next chunk's start offset.
    """
    for batch in split_batches(batches, "data", BATCH_BYTES):
        ids, chunk_offsets, boundaries, token_offsets = encoder.get().encode(
            batch["data"]
        )
        chunk_start = batch["seam"].to_numpy()
        n_bytes = batch["n_bytes"].to_numpy()
        # Base offset that converts positions in the document to positions in the batch buffer.
        base_offset = chunk_offsets[:-1] - np.maximum(chunk_start - _LOOK_BEHIND, 0)
        start_idx = boundaries.searchsorted(base_offset + chunk_start)
        end_idx = boundaries.searchsorted(
            base_offset + np.minimum(chunk_start + chunk_bytes, n_bytes)
        )
        first_byte = boundaries[start_idx] - base_offset
        end_byte = boundaries[end_idx] - base_offset
        # A chunk's cut-off point may not be stable, but that is harmless if it keeps no tokens.
        is_aligned = (
            (boundaries[end_idx] < chunk_offsets[1:])
            | (end_byte == n_bytes)
            | (start_idx == end_idx)
        )
        n_tokens = (token_offsets[end_idx] - token_offsets[start_idx]).astype(np.int64)
        n_output_ids = n_tokens * (is_aligned & keep_ids)
        output_ids = pa.ListArray.from_arrays(
            np.append(0, n_output_ids.cumsum()),
            ids[concat_ranges(token_offsets[start_idx], n_output_ids)].astype(np.int32),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_no": batch["row_no"],
                "n_bytes": n_bytes,
                "seam": chunk_start,
                "aligned": is_aligned,
                "first_byte": first_byte,
                "end_byte": end_byte,
                "n_tokens": n_tokens,
                "ids": output_ids,
            }
        )
