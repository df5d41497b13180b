"""Byte-level BPE encoding and decoding using a token rank file.

A regex pre-tokenises each text into pieces. The distinct pieces in a batch are bucketed by length,
and each bucket is a padded matrix with one row of token ids per piece. At every step, each row
merges its leftmost lowest-ranked pair and shifts the remaining tokens left. Only the two new pairs
are looked up, in an open-addressing hash table, and fully merged rows are removed from the matrix.

No shuffle is needed. The vocabulary is serialised with the tasks, so its file size is capped.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from shelfhouse.functions.columns import named
from shelfhouse.llm.frames import sanitise_text, with_computed_columns

# The split pattern that the common 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 32 << 20

_BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = -1


class PairRankTable:
    """A linear-probing hash table that maps a pair of token ids to the merged token's id."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        left, right, ranks = np.array(pairs, np.int64).reshape(-1, 3).T
        self._bits = max(4, (4 * len(ranks)).bit_length())
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._first_slots(left, right)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def _first_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``_NO_RANK`` if the pair cannot be merged."""
        keys, slots = self._first_slots(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[pending] = self._next(slots[pending])
        return self._ranks[slots].reshape(left.shape)


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer that uses ranks as token ids and has no special tokens."""

    ranks: dict[bytes, int]
    pairs: PairRankTable
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Build a tokenizer, treating every split of a token into two known tokens as a merge."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pairs = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        return cls(ranks, PairRankTable(pairs), pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(t): int(rank) for t, rank in lines}, pattern
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split = regex.compile(self.pattern).findall
        pieces = [split(text) for text in texts.to_pylist()]
        encoded = pa.array(
            list(chain.from_iterable(pieces)), pa.string()
        ).dictionary_encode()
        piece_ids = self._encode_pieces(encoded.dictionary.cast(pa.binary())).take(
            encoded.indices
        )
        text_offsets = np.cumsum([0, *map(len, pieces)])
        return pa.ListArray.from_arrays(
            piece_ids.offsets.take(text_offsets), piece_ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if any id is null or unknown."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as token ids, skipping merges for pieces already in the vocabulary."""
        sizes = pc.binary_length(pieces).to_numpy()
        pieces = pieces.to_numpy(zero_copy_only=False)
        piece_ranks = np.array(
            [self.ranks.get(piece, _NO_RANK) for piece in pieces], np.int32
        )
        is_token = piece_ranks != _NO_RANK
        results = [(np.flatnonzero(is_token), piece_ranks[is_token, None])]

        buckets = np.where(is_token, -1, np.searchsorted(_BUCKET_WIDTHS, sizes))
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            padded = (
                pieces[indices].astype(f"S{width}").view(np.uint8).reshape(-1, width)
            )
            results += self._merge_rows(indices, self._byte_ids[padded], sizes[indices])
        for index in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            results.append(
                (index[None], np.array([self._merge_long(pieces[index])], np.int32))
            )

        piece_indices = np.concatenate(
            [np.repeat(rows, (ids >= 0).sum(axis=1)) for rows, ids in results]
        )
        flat_ids = np.concatenate([ids[ids >= 0] for _, ids in results])
        offsets = np.concatenate(
            [[0], np.cumsum(np.bincount(piece_indices, minlength=len(pieces)))]
        )
        return pa.ListArray.from_arrays(
            offsets, flat_ids[np.argsort(piece_indices, kind="stable")]
        )

    def _merge_rows(
        self, indices: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to a padded matrix until no mergeable pairs remain.

        Yields the piece indices and token ids (padded with -1) of rows as they finish.
        ``ranks[row, column]`` is the rank of the token pair starting at that position.
        """
        ranks = self.pairs.lookup(ids, np.roll(ids, -1, axis=1))
        ranks[np.arange(ids.shape[1]) >= lengths[:, None] - 1] = _NO_RANK
        while len(ids):
            columns = np.arange(ids.shape[1])
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), merge_pos]
            done = merged == _NO_RANK
            if done.any():
                yield indices[done], np.where(
                    columns < lengths[done, None], ids[done], -1
                )
                indices, ids, ranks, lengths, merge_pos, merged = (
                    values[~done]
                    for values in (indices, ids, ranks, lengths, merge_pos, merged)
                )

            is_unshifted = columns[:-1] <= merge_pos[:, None]
            ids = np.where(is_unshifted, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_unshifted, ranks[:, :-1], ranks[:, 1:])
            lengths = lengths - 1
            rows = np.arange(len(ids))
            ids[rows, merge_pos], ranks[rows, merge_pos] = merged, _NO_RANK
            for left in (merge_pos - 1, merge_pos):
                paired = np.flatnonzero((left >= 0) & (left < lengths - 1))
                left = left[paired]
                ranks[paired, left] = self.pairs.lookup(
                    ids[paired, left], ids[paired, left + 1]
                )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece using a heap, avoiding the quadratic cost of the matrix approach."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and token_ends[start] < size:
                end = token_ends[token_ends[start]]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if 0 < middle < size and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [
            self.ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids`` with the token ids of each text, without truncation.

    Null or empty text produces an empty array. All rows are preserved, including duplicates.
    """

    def encode(texts: pa.Array) -> dict:
        return {"token_ids": tokenizer.encode(texts)}

    return with_computed_columns(
        docs, sanitise_text(text_column), encode, "token_ids array<int>"
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from each array of token ids.

    The output is binary because a slice of token ids may end mid-character. A null array is
    treated as empty, and an array containing a null or unknown id decodes to null.
    """

    def decode(ids: pa.ListArray) -> dict:
        return {"decoded": tokenizer.decode(ids)}

    token_ids = coalesce(named(ids_column).try_cast("array<int>"), array())
    return with_computed_columns(df, token_ids, decode, "decoded binary")


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass for round-trip validation."""

    def round_trip(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids, "decoded": tokenizer.decode(ids)}

    schema = "token_ids array<int>, decoded binary"
    return with_computed_columns(docs, sanitise_text(text_column), round_trip, schema)
