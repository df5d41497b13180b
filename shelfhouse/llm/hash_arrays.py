"""A read-only hash table mapping 64-bit hashes to count tuples, stored as sorted arrays on disk.

The hash space is range-partitioned into equal shards, one file each, with entries sorted by hash.
Hashes are uniformly distributed, so their high bits need not be stored: an index holds the start
offset of each bucket, and a lookup compares the low bits of the few entries in that bucket.
Tuples are dictionary-encoded, so counts stay exact.

Readers memory-map the files. Workers on the same machine share one copy, and pages are loaded only
on access.
"""

import mmap
import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from shelfhouse.llm.arrays import find_run_starts, sort_with_indices, hash_tuples
from shelfhouse.sources import folders
from shelfhouse.sources.files import create_file, to_local_path

MAX_DISTRIBUTED_BYTES = 32 << 30

_MAX_MAPPED_SHARDS = 8192
_ENTRIES_PER_BUCKET = 5
_HALF_KEY_BITS = np.uint64(32)


class Shard(NamedTuple):
    """The arrays in a shard file, stored in this order after a header containing their sizes."""

    tuples: np.ndarray
    tails: np.ndarray
    """The low bits of each entry's hash."""
    index: np.ndarray
    """The start offset of each bucket, followed by the total number of entries."""
    codes: np.ndarray
    """Each entry's index into ``tuples``."""


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table stored as ``shards`` files in ``folder``, with ``width`` counts per key.

    With ``tail_bytes=8``, keys are compared in full. With 4, an entry takes about seven bytes and
    one lookup in a billion returns another key's entry.
    """

    folder: str
    shards: int
    width: int
    tail_bytes: int = 8

    def shard_ranges(
        self, sorted_keys: np.ndarray, span: int = 1
    ) -> list[tuple[int, slice]]:
        """Return the id and key slice of each non-empty shard, or group of ``span`` shards."""
        shard_ids = self._shard_of(sorted_keys) // span
        starts = find_run_starts(shard_ids).tolist()
        stops = [*starts[1:], len(sorted_keys)]
        return [
            (int(shard_ids[start]), slice(start, stop))
            for start, stop in zip(starts, stops)
        ]

    def write_shard(
        self, shard: int, sorted_keys: np.ndarray, values: np.ndarray
    ) -> None:
        """Write a shard file. ``values`` has ``width`` rows and one column per key."""
        codes, unique_hashes = pd.factorize(hash_tuples(values))
        tuples = np.zeros((len(unique_hashes), self.width), np.int64)
        tuples[codes] = values.T
        n_buckets = len(sorted_keys) // _ENTRIES_PER_BUCKET + 1
        bucket_sizes = np.bincount(
            self._stretch_of(sorted_keys, n_buckets), minlength=n_buckets
        )
        arrays = Shard(
            tuples, sorted_keys, np.append(0, np.cumsum(bucket_sizes)), codes
        )
        with create_file(f"{self.folder}/{shard}.bin") as stream:
            stream.write(np.array([array.size for array in arrays], "<i8").tobytes())
            for array, dtype in zip(arrays, self._types(len(tuples))):
                stream.write(array.astype(dtype).tobytes())

    def map_shard(self, shard: int) -> Shard:
        """Memory-map a shard file and return its arrays as views."""
        folder = to_local_path(self.folder) or SparkFiles.get(
            posixpath.basename(self.folder)
        )
        with open(f"{folder}/{shard}.bin", "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
        arrays = [sizes := np.frombuffer(data, "<i8", len(Shard._fields))]
        for size, dtype in zip(sizes, self._types(sizes[0] // self.width)):
            arrays.append(
                np.frombuffer(data, dtype, size, sum(array.nbytes for array in arrays))
            )
        return Shard(arrays[1].reshape(-1, self.width), *arrays[2:])

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of ``width`` counts for each key, or zeros if the key is missing.

        Keys are sorted and deduplicated first, so each file is read sequentially.
        """
        keys, sort_indices = sort_with_indices(keys)
        unique_keys = keys[find_run_starts(keys)]
        inverse_indices = np.zeros(len(keys), np.int64)
        inverse_indices[sort_indices[1:]] = np.cumsum(keys[1:] != keys[:-1])
        counts = np.zeros((len(unique_keys), self.width), np.int64)
        for shard, key_slice in self.shard_ranges(unique_keys):
            self._fill_from(
                self._mapped(shard), unique_keys[key_slice], counts[key_slice]
            )
        return counts.take(inverse_indices, axis=0)

    def _fill_from(self, shard: Shard, keys: np.ndarray, out: np.ndarray) -> None:
        tuples, tails, index, codes = shard
        buckets = self._stretch_of(keys, len(index) - 1)
        query_tails = keys.astype(tails.dtype)
        starts = index.take(buckets)
        stops = index[1:].take(buckets)
        if max_bucket_size := int((stops - starts).max()):
            starts = np.minimum(starts, len(tails) - max_bucket_size, dtype=np.int64)
            is_match = (
                sliding_window_view(tails, max_bucket_size)[starts]
                == query_tails[:, None]
            )
            entries = starts + is_match.argmax(axis=1)
            tuples.take(codes.take(entries), axis=0, out=out, mode="clip")
            out[(tails.take(entries) != query_tails) | (entries >= stops)] = 0

    @cached_property
    def _mapped(self) -> Callable[[int], Shard]:
        return lru_cache(_MAX_MAPPED_SHARDS)(self.map_shard)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_mapped"}

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = (keys >> _HALF_KEY_BITS) * np.uint64(self.shards) >> _HALF_KEY_BITS
        return shard_ids.astype(np.min_scalar_type(self.shards))

    def _stretch_of(self, keys: np.ndarray, n_buckets: int) -> np.ndarray:
        offset_in_shard = (keys >> _HALF_KEY_BITS) * np.uint64(self.shards) & np.uint64(
            0xFFFFFFFF
        )
        return (offset_in_shard * np.uint64(n_buckets) >> _HALF_KEY_BITS).view(np.int64)

    def _types(self, n_tuples: int) -> tuple[str, ...]:
        return (
            "<i8",
            f"<u{self.tail_bytes}",
            "<u4",
            f"<u{np.min_scalar_type(n_tuples).itemsize}",
        )


def prepare_for_mmap(spark: SparkSession, table: ShardedHashTable) -> None:
    """Make a fully written table available for executors to memory-map.

    Files in a mounted folder are mapped in place, regardless of size. Spark must copy files in any
    other storage to each executor, so those tables are rejected above ``MAX_DISTRIBUTED_BYTES``.
    """
    if to_local_path(table.folder):
        return
    if folders.size_in_bytes(spark, table.folder) > MAX_DISTRIBUTED_BYTES:
        raise ValueError(
            f"{table.folder} is too large to copy to executors; use a mounted folder"
        )
    spark.sparkContext.addFile(table.folder, recursive=True)
