"""Aggregate counts by n-gram across a cluster, shuffling only a few bytes per n-gram.

A count matrix has one column per n-gram: ``order`` rows of token ids, followed by rows of counts.
Each task pre-aggregates its matrix and hash-partitions it on the full n-gram into one compressed
block per shard, then Spark groups the blocks by shard. Frequent words or contexts cannot skew a
shard, and a frequent n-gram appears only once per block.

With very many shards, blocks would shrink to a few n-grams each. In that case each block targets a
span (range) of shards, and intermediate stages aggregate and repartition the blocks of each span.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelfhouse.llm.arrays import (
    coalesce_matrices,
    find_run_starts,
    sort_with_indices,
    hash_tuples,
)
from shelfhouse.llm.hash_arrays import ShardedHashTable

TALLY_SIZE = 800_000
MOST_BLOCKS_PER_TALLY = 512

_BLOCK_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "size": pa.int64(), "planes": pa.list_(pa.list_(pa.binary()))}
)
BLOCK_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)


def sum_ngram_counts(matrix: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by n-gram, returning the sorted hash keys and a matrix with one column per key."""
    keys, sort_indices = sort_with_indices(hash_tuples(matrix[:order]))
    starts = find_run_starts(keys)
    bounds = np.append(starts, len(keys))
    prefix_sums = np.zeros(len(keys) + 1, np.uint64)
    result = np.zeros((len(matrix), len(starts)), np.uint64)
    matrix[:order].take(sort_indices[starts], axis=1, out=result[:order], mode="clip")
    for counts, sums in zip(matrix[order:], result[order:]):
        # Most counts are small, so downcasting keeps them in cache while they are reordered.
        if max_count := counts.max(initial=0):
            prefix_sums[1:] = counts.astype(np.min_scalar_type(max_count)).take(
                sort_indices
            )
            boundary_sums = np.cumsum(prefix_sums, out=prefix_sums)[bounds]
            np.subtract(boundary_sums[1:], boundary_sums[:-1], out=sums)
    return keys[starts], result


def _plan_shuffle_spans(table: ShardedHashTable) -> list[int]:
    """Return the number of shards per block at each shuffle stage, ending with one."""
    spans = [1]
    while spans[0] * MOST_BLOCKS_PER_TALLY < table.shards:
        spans.insert(0, spans[0] * MOST_BLOCKS_PER_TALLY)
    return spans


def to_blocks(
    matrix: np.ndarray, order: int, table: ShardedHashTable, span: int | None = None
) -> pa.RecordBatch:
    """Aggregate counts into blocks of ``span`` shards each (default: the first stage's span)."""
    keys, matrix = sum_ngram_counts(matrix, order)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        {
            "shard": shard,
            "size": len(keys[part]),
            "planes": _compress_counts(matrix[:, part], compressor),
        }
        for shard, part in table.shard_ranges(
            keys, span or _plan_shuffle_spans(table)[0]
        )
    ]
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def _compress_counts(
    matrix: np.ndarray, compressor: zstandard.ZstdCompressor
) -> list[list[bytes]]:
    """Compress each row's byte planes separately, omitting all-zero high-order planes."""
    matrix = matrix.take(sort_with_indices(matrix[0])[1], axis=1)
    matrix[0, 1:] = np.diff(matrix[0])
    widths = [
        (int(max_value).bit_length() + 7) // 8 for max_value in matrix.max(axis=1)
    ]
    return [
        [
            compressor.compress(row.view(np.uint8)[offset::8].copy())
            for offset in range(width)
        ]
        for row, width in zip(matrix, widths)
    ]


def _decompress_counts(
    block: dict, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    matrix = np.zeros((len(block["planes"]), block["size"]), "<u8")
    for row, planes in zip(matrix, block["planes"]):
        for offset, plane in enumerate(planes):
            row.view(np.uint8)[offset::8] = np.frombuffer(
                decompressor.decompress(plane), np.uint8
            )
    matrix[0] = np.cumsum(matrix[0])
    return matrix


def _iter_count_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    non_empty = (
        block for batch in batches for block in batch.to_pylist() if block["size"]
    )
    return coalesce_matrices(
        (_decompress_counts(block, decompressor) for block in non_empty), TALLY_SIZE
    )


def _reshuffle_blocks(
    blocks: DataFrame, table: ShardedHashTable, order: int, span: int, next_span: int
) -> DataFrame:
    """Repartition blocks into smaller spans, salting each span into as many groups as shards."""

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in _iter_count_matrices(batches):
            yield to_blocks(matrix, order, table, next_span)

    salted = blocks.withColumn("share", pmod(xxhash64("planes"), lit(span)))
    return salted.groupBy("shard", "share").applyInArrow(split_blocks, BLOCK_SCHEMA)


def for_each_shard(
    blocks: DataFrame,
    table: ShardedHashTable,
    order: int,
    n_counts: int,
    process_shard: Callable[[int, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Aggregate every shard, including empty ones, and call ``process_shard(shard, keys, matrix)``.

    The result contains the blocks returned by ``process_shard``, ready for further aggregation.
    """

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        matrix = np.zeros((order + n_counts, 0), np.uint64)
        for chunk in _iter_count_matrices(batches):
            keys, matrix = sum_ngram_counts(
                np.hstack([matrix, chunk]) if len(keys) else chunk, order
            )
        yield from process_shard(key[0].as_py(), keys, matrix)

    for span, next_span in pairwise(_plan_shuffle_spans(table)):
        blocks = _reshuffle_blocks(blocks, table, order, span, next_span)
    all_shards = blocks.sparkSession.range(table.shards).toDF("shard")
    padded_blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    return padded_blocks.groupBy("shard").applyInArrow(aggregate_shard, BLOCK_SCHEMA)
