"""Arrow record batch utilities for the executor-side code of the corpus operators."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def split_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches so each holds about ``max_bytes`` of a column, plus at most one extra value."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy()
        byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty sequence of rows to a record batch."""
    return pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)


def rows_in(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a flat batch. Converting via NumPy is faster, but loses nulls."""
    columns = (
        column.to_pylist() if column.null_count else column.to_numpy(False).tolist()
        for column in batch.columns
    )
    return zip(*columns)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def build_list_array(
    values: np.ndarray | pa.Array, row_ids: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list for each of ``n_rows`` rows. Input must be sorted by row ID."""
    return pa.ListArray.from_arrays(row_ids.searchsorted(np.arange(n_rows + 1)), values)
