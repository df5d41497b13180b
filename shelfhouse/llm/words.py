"""Tokenize batches of texts into flat word arrays, and hash the words."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfhouse.llm.arrays import run_ids_from_lengths, hash_tuples

HASH_SEED = 42

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch, flattened in text order."""

    distinct: pa.Array
    """The dictionary of distinct words."""
    codes: np.ndarray
    """The index into ``distinct`` of each word."""
    rows: np.ndarray
    """The row index of each word's source text."""
    counts: np.ndarray
    """The word count of each text."""

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.rows, values, len(self.counts))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    row_ids = run_ids_from_lengths(pc.list_value_length(token_lists).to_numpy())[
        is_word
    ]
    encoded = tokens.filter(is_word).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return WordBatch(
        encoded.dictionary, codes, row_ids, np.bincount(row_ids, minlength=len(texts))
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and a word count per text, tokenizing like ``split_words``.

    A word of up to 15 bytes is packed with its length into two integers, read directly from the
    text buffer. Only longer words are sliced out as byte strings.
    """
    buffer = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
    data = np.frombuffer(buffer, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def read_uint64(offset: int, word_indices: np.ndarray | slice) -> np.ndarray:
        masks = _LOW_BYTE_MASKS.take(sizes[word_indices] - offset, mode="clip")
        return uint64_view[offset:][starts[word_indices]] & masks

    over_8_bytes = np.flatnonzero(sizes > 8)
    over_15_bytes = np.flatnonzero(sizes > 15)
    tails = sizes.astype(np.uint64)
    tails[over_8_bytes] |= read_uint64(8, over_8_bytes) << 8
    tails[over_15_bytes] = [
        xxhash.xxh64_intdigest(buffer[start : start + size])
        for start, size in zip(
            starts[over_15_bytes].tolist(), sizes[over_15_bytes].tolist()
        )
    ]
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return hash_tuples([read_uint64(0, slice(None)), tails]), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 of each string's UTF-8 bytes, seeded like Spark's ``xxhash64``."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(encoded))
