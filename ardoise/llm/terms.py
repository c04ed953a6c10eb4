"""Tokenization and term counting for a batch of texts within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The same rule as a translation table: lowercases ASCII letters and maps delimiters to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Number of bytes of text that a task tokenizes at a time.
SLICE_BYTES = 2**22


class TermCounts(NamedTuple):
    """Sparse term frequencies per text, sorted by text index (``rows``) and then by term id."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "TermCounts":
        return TermCounts(*(column[selector] for column in self))


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize UTF-8 byte strings, returning each term's row index and the terms in order."""
    normalized = pa.array(
        [text.translate(_TERM_TRANSLATION_TABLE) for text in texts.to_pylist()],
        pa.large_binary(),
    )
    token_lists = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
    tokens = token_lists.flatten()
    is_term = pc.binary_length(tokens).to_numpy() > 0
    rows = pc.list_parent_indices(token_lists).to_numpy()[is_term]
    return rows, tokens.filter(is_term).dictionary_encode()


def count_terms(
    rows: np.ndarray, terms: pa.DictionaryArray, vocabulary: pa.Array
) -> tuple[TermCounts, TermCounts]:
    """Return the counts of in-vocabulary and out-of-vocabulary (OOV) terms.

    In-vocabulary term ids index ``vocabulary``; OOV term ids index ``terms.dictionary``.
    """
    vocab_size = len(vocabulary)
    dictionary = terms.dictionary
    vocab_ids = pc.index_in(dictionary, vocabulary).fill_null(-1).to_numpy()
    term_ids = np.where(
        vocab_ids < 0, vocab_size + np.arange(len(dictionary)), vocab_ids
    )[terms.indices.to_numpy()]
    packed_keys, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    all_counts = TermCounts(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)
    oov_counts = all_counts.where(all_counts.terms >= vocab_size)
    return all_counts.where(all_counts.terms < vocab_size), oov_counts._replace(
        terms=oov_counts.terms - vocab_size
    )
