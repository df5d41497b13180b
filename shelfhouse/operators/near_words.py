"""Count word co-occurrences without shuffling one row per occurrence.

This is the "stripes" method of Lin and Dyer, "Data-Intensive Text Processing with MapReduce"
(2010). Each task processes texts in chunks and emits one stripe per word: a row of co-occurring
words and their counts. The stripes are shuffled by word and summed. All counts are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfhouse.sources.scratch import materialize

CHUNK_SIZE = 1 << 20

_STRIPE_SCHEMA = "term string, related string, counts array<long>"
_PAIR_SCHEMA = "term string, related string, count long"
# Words are dictionary-encoded per chunk, and a pair is packed into an int64 with one id per half.
_HALF_BITS = 32
_LOW_BITS_MASK = (1 << _HALF_BITS) - 1

_Batches = Iterator[pa.RecordBatch]


def count_cooccurrences(
    texts: DataFrame,
    max_distance: int,
    min_count: float,
    num_partitions: int,
    chunk_size: int = CHUNK_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Count co-occurrences within ``max_distance`` words, as materialized pair and word tables.

    The ``words`` of a text must be distinct and contain no spaces. The first table has the pairs
    (``term`` < ``related``) whose ``count`` is at least ``min_count``. The second has each ``term``
    with its total co-occurrence ``count``, including pairs below that threshold.
    """

    def map_stripes(batches: _Batches) -> _Batches:
        for chunk in _rechunk_batches(batches, "words", chunk_size):
            if len(chunk["words"].flatten()):
                yield _count_chunk_cooccurrences(chunk["words"], max_distance)

    def reduce_stripes(batches: _Batches) -> _Batches:
        for terms, words, pairs, counts in _sum_stripes(
            _rechunk_batches(batches, "counts", chunk_size)
        ):
            term_word_ids = pc.index_in(terms, words).to_numpy()
            mask = (counts >= min_count) | (
                term_word_ids[pairs >> _HALF_BITS] == pairs & _LOW_BITS_MASK
            )
            decoded = terms.take(pairs[mask] >> _HALF_BITS), words.take(
                pairs[mask] & _LOW_BITS_MASK
            )
            yield pa.record_batch(
                [*decoded, counts[mask]], ["term", "related", "count"]
            )

    stripes = (
        texts.select("words")
        .mapInArrow(map_stripes, _STRIPE_SCHEMA)
        .repartition(num_partitions, "term")
    )
    totals = materialize(
        stripes.sortWithinPartitions("term").mapInArrow(reduce_stripes, _PAIR_SCHEMA)
    )
    is_pair = col("term") != col("related")
    return totals.filter(is_pair), materialize(totals.filter(~is_pair).drop("related"))


def _rechunk_batches(batches: _Batches, column: str, chunk_size: int) -> _Batches:
    """Regroup rows into chunks, flushing once the lists in ``column`` total ``chunk_size`` items."""
    buffer, remaining = [], chunk_size
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(
                pc.list_value_length(batch[column]).fill_null(0).to_numpy()
            )
            stop = min(int(np.searchsorted(end_offsets, remaining)) + 1, len(batch))
            buffer.append(batch[:stop])
            batch = batch[stop:]
            remaining = remaining - end_offsets[stop - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], chunk_size
    if buffer:
        yield pa.concat_batches(buffer)


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _count_chunk_cooccurrences(texts: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Build the stripes for a chunk of texts. A word's self-pair stores its total count."""
    words, word_ids = _dictionary_encode(texts.flatten().cast(pa.string()))
    order = pc.sort_indices(words).to_numpy()
    words = words.take(order)
    word_ids = np.argsort(order)[word_ids]
    pairs, counts = _count_pairs(
        word_ids, pc.list_parent_indices(texts).to_numpy(), max_distance
    )
    is_self_pair = pairs >> _HALF_BITS == pairs & _LOW_BITS_MASK
    counts[is_self_pair] = 0
    counts[is_self_pair] = np.bincount(pairs >> _HALF_BITS, counts) + np.bincount(
        pairs & _LOW_BITS_MASK, counts
    )
    return _build_stripes(words, words, pairs, counts)


def _count_pairs(
    word_ids: np.ndarray, text_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted packed pairs within ``max_distance`` in the same text, and their counts."""
    all_pairs = np.empty(len(word_ids) * (max_distance + 1), np.int64)
    num_pairs = 0
    for distance in range(min(max_distance + 1, len(word_ids))):
        left = word_ids[: len(word_ids) - distance]
        right = word_ids[distance:]
        pairs = np.minimum(left, right) << _HALF_BITS | np.maximum(left, right)
        pairs = pairs[text_ids[: len(left)] == text_ids[distance:]]
        all_pairs[num_pairs : num_pairs + len(pairs)] = pairs
        num_pairs += len(pairs)
    all_pairs = all_pairs[:num_pairs]
    all_pairs.sort()
    starts = _group_start_indices(all_pairs)
    return all_pairs[starts], np.diff(starts, append=num_pairs)


def _group_start_indices(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))


def _build_stripes(
    terms: pa.Array, words: pa.Array, pairs: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build one stripe per term. Each term's entries in ``pairs`` must be contiguous."""
    starts = _group_start_indices(pairs >> _HALF_BITS)
    offsets = pa.array(np.append(starts, len(pairs)), pa.int32())
    related = pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.take(pairs & _LOW_BITS_MASK)), " "
    )
    columns = (
        terms.take(pairs[starts] >> _HALF_BITS),
        related,
        pa.ListArray.from_arrays(offsets, counts),
    )
    return pa.record_batch(list(columns), ["term", "related", "counts"])


def _sum_stripes(
    chunks: _Batches,
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Sum stripes that are sorted by term, carrying each chunk's last term over to the next."""
    carryover = []
    for chunk in chunks:
        chunk = pa.concat_batches(
            [
                *(_build_stripes(*sums) for sums in carryover),
                _normalize_stripe_types(chunk),
            ]
        )
        related = pc.split_pattern(chunk["related"], " ")
        (terms, term_ids), (words, word_ids) = _dictionary_encode(
            chunk["term"]
        ), _dictionary_encode(related.flatten())
        term_ids = term_ids[pc.list_parent_indices(related).to_numpy()]
        pairs, pair_ids = _dictionary_encode(
            pa.array(term_ids << _HALF_BITS | word_ids)
        )
        pairs = pairs.to_numpy()
        counts = np.bincount(pair_ids, chunk["counts"].flatten().to_numpy()).astype(
            np.int64
        )
        is_last_term = pairs >> _HALF_BITS == term_ids[-1]
        yield terms, words, pairs[~is_last_term], counts[~is_last_term]
        carryover = [(terms, words, pairs[is_last_term], counts[is_last_term])]
    yield from carryover


def _normalize_stripe_types(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Cast stripes to the ``_build_stripes`` schema, whichever Arrow types the session uses."""
    types = {
        "term": pa.string(),
        "related": pa.string(),
        "counts": pa.list_(pa.int64()),
    }
    return stripes.cast(pa.schema(types))
