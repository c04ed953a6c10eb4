"""Byte-level BPE encoding with offsets and safe split boundaries.

A byte-level BPE tokenizer pre-tokenizes text into runs of letters, digits, other symbols and
whitespace, and never merges across runs. Its regex has no lookbehind and uses lookahead only after
whitespace. A position is therefore *stable* (encoding the two sides separately gives the same
tokens as encoding them together) if

* whitespace follows a non-whitespace character, or
* an ASCII letter or digit is followed by an ASCII character of another class,

unless the two bytes are adjacent in a special token. This also enables caching: the segments
between stable boundaries are mostly words, so each distinct segment is encoded once and reused.
"""

import json
import os
import string
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ardoise.llm.workers import PerWorker
from ardoise.sources.files import HadoopFileSystem

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text to encode per call, and the size limit of each worker's word-to-token-ids cache.
BATCH_BYTES = 6 * 2**20
_MEMORY_BYTES = 32 * 2**20

# All non-ASCII code points classified as whitespace in any Unicode version.
_UNICODE_SPACES = (
    "\u0085\u00a0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u200b\u2028\u2029\u202f\u205f\u3000"
)


class EncodedBatch(NamedTuple):
    """Token ids and offsets for a batch of concatenated texts."""

    ids: np.ndarray
    # Start byte offset of each text, followed by the end offset of the last text.
    edges: np.ndarray
    # Byte offsets of all text edges and stable boundaries, and the token count before each.
    boundaries: np.ndarray
    tokens_before: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        """Split the token ids into one array per text."""
        split_indices = self.boundaries.searchsorted(self.edges[1:-1])
        return np.split(self.ids, self.tokens_before[split_indices])


class Encoder:
    """Caching encoder that matches ``tokenizers``, without adding special tokens or truncating."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._stable_pairs = _stable_pairs(specials).ravel()
        self._space_tails = np.zeros(2**16, bool)
        self._space_tails[
            [int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES]
        ] = True
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode non-null UTF-8 texts. Invalid bytes are decoded as U+FFFD."""
        texts = texts.cast(pa.binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]
        boundaries = self._boundaries(data, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        ids = self._look_up(
            pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
        )
        return EncodedBatch(
            ids.values.to_numpy(), text_offsets, boundaries, ids.offsets.to_numpy()
        )

    def _boundaries(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_stable = np.zeros(len(data) + 1, bool)
        is_stable[1:-1] = self._stable_pairs[byte_pairs]
        is_stable[2:] &= ~self._space_tails[byte_pairs]
        is_stable[text_offsets] = True
        return np.flatnonzero(is_stable).astype(np.int32)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Frequent words tend to be cached first, so evict the newer half of the cache.
        while self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_array.dictionary
        uncached = batched(
            self._words[num_cached:].to_numpy(zero_copy_only=False), 4096
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, uncached)]
        )
        return self._word_ids.take(dict_array.indices[num_cached:])

    def _encode_words(self, words: tuple[bytes, ...]) -> pa.ListArray:
        texts = [word.decode(errors="replace") for word in words]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._word_ids.type)


def _stable_pairs(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of stable boundaries, indexed by (previous byte, next byte)."""
    is_stable = np.zeros((256, 256), bool)
    is_stable[ord("!") :, list(string.whitespace.encode())] = True
    for chars in (string.ascii_letters.encode(), string.digits.encode()):
        is_stable[
            np.ix_(list(chars), [byte for byte in range(128) if byte not in chars])
        ] = True
    for pair in chain.from_iterable(
        pairwise(token.encode()) for token in special_tokens
    ):
        is_stable[pair] = False
    return is_stable


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> PerWorker[Encoder]:
    """Read a tokenizer file once and return per-worker encoders whose caches persist across tasks.

    ``path`` is a local file or a URL that Spark can read. It defaults to ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR``. Raises ``ValueError`` if the tokenizer is not a plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    url = path if ":/" in path else f"file://{os.path.abspath(path)}"
    tokenizer_json = HadoopFileSystem(spark, url).read_text(url)
    if not _has_stable_boundaries(json.loads(tokenizer_json)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return PerWorker(spark, lambda: Encoder(tokenizer_json))


def _has_stable_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
