"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model.

Based on Chen and Goodman, "An empirical study of smoothing techniques for language modeling"
(1998). All n-grams in the training texts are counted, without pruning. Texts are tokenized by
lowercasing A-Z, splitting on ASCII whitespace and appending an end-of-sequence (EOS) token. The
context of the first tokens is padded with start tokens.

Training scans the texts twice: once for the vocabulary and once for the highest-order n-grams. Each
lower order is derived from the one above it. Scoring is a single pass with no shuffle, in which
workers look up n-grams in the memory-mapped tables.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfhouse.llm.arrays import coalesce_matrices, run_ids_from_lengths, hash_tuples
from shelfhouse.llm.frames import iter_slices, sanitise_text, with_computed_columns
from shelfhouse.llm.hash_arrays import ShardedHashTable, prepare_for_mmap
from shelfhouse.llm.ngram_counts import (
    BLOCK_SCHEMA,
    TALLY_SIZE,
    for_each_shard,
    to_blocks,
)
from shelfhouse.llm.words import hash_words
from shelfhouse.sources import folders
from shelfhouse.sources.files import create_file, open_file
from shelfhouse.sources.scans import shuffle_partitions
from shelfhouse.sources.scratch import create_scratch_folder

NGRAM_ORDER = 3

_EOS_HASH = 0
_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = 0, 1, 2
# Below the highest order, each n-gram stores its own count and four context statistics: the total
# count of its successors, and the number of successors with a count of 1, 2 and 3+.
_CONTEXT_WIDTH = 5
# Discounts for counts of 1, 2 and 3+, used if the corpus is too small or uniform to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MIN_ENTRIES_PER_SHARD = 20_000

_SCORE_SCHEMA = (
    "n_tokens long, n_known long, unigram_log10 double, log10 double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model's table locations and summary statistics."""

    vocabulary: ShardedHashTable
    """Maps each token to its count and id."""
    ngrams: list[ShardedHashTable]
    """One table per n-gram order, starting with unigrams."""
    discounts: list[list[float]]
    """The discounts for counts of 1, 2 and 3+ at each order."""
    empty_context: list[int]
    """The four context statistics of the empty context."""
    n_tokens: int
    n_types: int

    def probabilities(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the probability of each token at ``positions``, given the preceding tokens.

        The lowest order is interpolated with a uniform distribution over the vocabulary plus one
        unknown token.
        """
        probs = np.full(len(ids), 1 / (self.n_types + 1))
        keys, context = np.zeros_like(ids), np.array([self.empty_context])
        for table, discounts in zip(self.ngrams, self.discounts):
            total = np.roll(context[:, 0], 1)
            backoff_mass = np.roll(
                sum(context[:, k] * d for k, d in enumerate(discounts, 1)), 1
            )
            keys = hash_tuples([np.roll(keys, 1) + ids])
            entries = table.lookup(keys)
            count, context = entries[:, 0], entries[:, 1:]
            discounted_count = count - np.take([0, *discounts], count, mode="clip")
            np.divide(
                discounted_count + backoff_mass * probs,
                total,
                out=probs,
                where=total > 0,
            )
        return probs[positions]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the ``score_texts`` output columns for one batch."""
        ids, positions, token_counts, lengths = _encode_token_ids(
            texts, self.vocabulary, len(self.ngrams)
        )
        rows = run_ids_from_lengths(lengths)
        unigram_probs = (token_counts + 0.5) / (
            self.n_tokens + 0.5 * (self.n_types + 1)
        )
        log10 = np.bincount(rows, np.log10(self.probabilities(ids, positions)))
        return {
            "n_tokens": lengths,
            "n_known": np.bincount(rows[token_counts > 0], minlength=len(texts)),
            "unigram_log10": np.bincount(rows, np.log10(unigram_probs)),
            "log10": log10,
            "perplexity": 10 ** (-log10 / lengths),
        }


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = NGRAM_ORDER,
    text_column: str = "text",
) -> LanguageModel:
    """Train on all texts and save the model to a new ``folder``, by default in scratch space.

    A null or empty text counts as one EOS token, and rows are not deduplicated. Empty input
    produces a model with an empty vocabulary that assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    spark = docs.sparkSession
    if folder and folders.exists(spark, folder):
        raise FileExistsError(folder)
    folder = folders.qualify_path(spark, folder or create_scratch_folder(spark))
    # Spark identifies folders copied to executors by basename alone, so it must be unique.
    prefix = f"{folder}/{uuid.uuid4().hex}"
    texts = docs.select(sanitise_text(text_column))

    vocabulary = ShardedHashTable(f"{prefix}-vocabulary", shuffle_partitions(spark), 2)
    _write_vocabulary(texts, vocabulary)
    ((n_tokens, n_types, *_),) = _compute_counts_of_counts(spark, [vocabulary])

    def make_table(n: int) -> ShardedHashTable:
        max_entries = n_types if n == 1 else n_tokens
        parallelism = min(
            shuffle_partitions(spark), max_entries // _MIN_ENTRIES_PER_SHARD
        )
        n_shards = max(1, parallelism, math.ceil(max_entries / TALLY_SIZE))
        width = 1 if n == order else _CONTEXT_WIDTH
        return ShardedHashTable(f"{prefix}-order-{n}", n_shards, width, tail_bytes=4)

    ngrams = [make_table(n) for n in range(1, order + 1)]
    _write_ngrams(texts, vocabulary, ngrams)
    counts_of_counts = _compute_counts_of_counts(spark, ngrams)

    total, n_distinct, n1, n2, *_ = counts_of_counts[0]
    empty_context = [total, n1, n2, n_distinct - n1 - n2]
    discounts = [estimate_discounts(*stats[2:]) for stats in counts_of_counts]
    model = LanguageModel(
        vocabulary, ngrams, discounts, empty_context, n_tokens, n_types
    )
    with create_file(f"{folder}/model.json") as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that ``train_language_model`` saved to ``folder``."""
    with open_file(f"{folders.qualify_path(spark, folder)}/model.json") as stream:
        metadata = json.loads(stream.read())
    tables = [
        ShardedHashTable(**table)
        for table in (metadata.pop("vocabulary"), *metadata.pop("ngrams"))
    ]
    for table in tables:
        prepare_for_mmap(spark, table)
    return LanguageModel(tables[0], tables[1:], **metadata)


def score_texts(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Score each text in full, keeping duplicate rows. A null or empty text is one EOS token.

    Adds or replaces ``n_tokens``, ``n_known`` (tokens seen in training), ``log10`` (the text's
    log probability), ``perplexity`` and ``unigram_log10`` (a baseline log probability from
    unigram counts with add-0.5 smoothing).
    """
    return with_computed_columns(
        docs, sanitise_text(text_column), model.score, _SCORE_SCHEMA
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1-4."""
    n = (n1, n2, n3, n4)
    if all(n):
        scale = n1 / (n1 + 2 * n2)
        discounts = [
            count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(_FALLBACK_DISCOUNTS)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique token hashes, each token's index into them, and text lengths in tokens."""
    hashes, word_counts = hash_words(pc.ascii_lower(texts))
    hashes = np.insert(hashes, np.cumsum(word_counts), _EOS_HASH)
    codes, unique_hashes = pd.factorize(hashes, size_hint=len(hashes) // 4)
    return unique_hashes, codes, word_counts + 1


def _encode_token_ids(
    texts: pa.Array, vocabulary: ShardedHashTable, order: int
) -> tuple[np.ndarray, ...]:
    """Encode texts as token ids, padding each text with start tokens.

    Returns the padded ids, each token's position in them, each token's training count, and the
    number of tokens per text.
    """
    hashes, codes, lengths = _tokens(texts)
    counts, known_ids = vocabulary.lookup(hash_tuples([hashes])).take(codes, axis=0).T
    positions = np.arange(len(codes)) + (run_ids_from_lengths(lengths) + 1) * (
        order - 1
    )
    ids = np.full(len(codes) + len(texts) * (order - 1), _START_ID, np.uint64)
    ids[positions] = np.where(counts > 0, known_ids, _UNKNOWN_ID)
    return ids, positions, counts, lengths


def _build_count_blocks(
    texts: DataFrame,
    count_fn: Callable[[pa.Array], np.ndarray],
    order: int,
    table: ShardedHashTable,
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = (
            count_fn(chunk) for batch in batches for chunk in iter_slices(batch[0])
        )
        for tally in coalesce_matrices(tallies, TALLY_SIZE):
            yield to_blocks(tally, order, table)

    return texts.mapInArrow(count_partition, BLOCK_SCHEMA)


def _write_vocabulary(texts: DataFrame, vocabulary: ShardedHashTable) -> None:
    """Write the vocabulary, assigning small ids to frequent tokens so n-grams pack compactly."""

    def count_tokens(chunk: pa.Array) -> np.ndarray:
        hashes, codes, _ = _tokens(chunk)
        return np.vstack([hashes, np.bincount(codes).astype(np.uint64)])

    def finalise_shard(shard: int, keys: np.ndarray, tally: np.ndarray) -> list:
        counts = tally[1].astype(np.int64)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = _FIRST_WORD_ID + ranks * vocabulary.shards + shard
        vocabulary.write_shard(shard, keys, np.vstack([counts, ids]))
        return []

    blocks = _build_count_blocks(texts, count_tokens, 1, vocabulary)
    _run_write_job(
        for_each_shard(blocks, vocabulary, 1, 1, finalise_shard), [vocabulary]
    )


def _write_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, ngrams: list[ShardedHashTable]
) -> None:
    max_order = len(ngrams)

    def count_ngrams(chunk: pa.Array) -> np.ndarray:
        ids, positions, _, _ = _encode_token_ids(chunk, vocabulary, max_order)
        columns = [ids[positions - lag] for lag in reversed(range(max_order))]
        return np.vstack([*columns, np.ones(len(positions), np.uint64)])

    def write_order(blocks: DataFrame, order: int) -> DataFrame:
        table = ngrams[order - 1]

        def finalise_shard(
            shard: int, keys: np.ndarray, tally: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            table.write_shard(shard, keys, tally[order:])
            if order > 1:
                for lower_order_tally in _derive_lower_order_counts(tally, order):
                    yield to_blocks(lower_order_tally, order - 1, ngrams[order - 2])

        return for_each_shard(blocks, table, order, table.width, finalise_shard)

    blocks = _build_count_blocks(texts, count_ngrams, max_order, ngrams[-1])
    for order in range(max_order, 0, -1):
        blocks = write_order(blocks, order)
    _run_write_job(blocks, ngrams)


def _derive_lower_order_counts(tally: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the counts that distinct n-grams contribute to the next lower order.

    Each n-gram increments its suffix's continuation count and adds a successor to its prefix.
    """
    observed = tally[: order + 1].compress(tally[order] > 0, axis=1)
    ids, count = observed[:order], observed[order]
    zeros = np.zeros(len(count), bool)
    yield np.vstack([ids[1:], ~zeros, zeros, zeros, zeros, zeros])
    yield np.vstack([ids[:-1], zeros, count, count == 1, count == 2, count > 2])


def _run_write_job(df: DataFrame, output_tables: list[ShardedHashTable]) -> None:
    df.write.format("noop").mode("overwrite").save()
    for table in output_tables:
        prepare_for_mmap(df.sparkSession, table)


def _compute_counts_of_counts(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> list[tuple[int, ...]]:
    """Return each table's total count and its number of entries with counts >0, 1, 2, 3 and 4."""
    columns = ["table", "total", "different", "once", "twice", "thrice", "four_times"]

    def compute_shard_stats(table: ShardedHashTable, shard: int) -> list[int]:
        tuples, _, _, codes = table.map_shard(shard)
        counts = tuples[:, 0]
        entries_per_tuple = np.bincount(codes, minlength=len(tuples))
        metrics = [counts, counts > 0, *(counts == k for k in (1, 2, 3, 4))]
        return [int(entries_per_tuple @ metric) for metric in metrics]

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                dict(zip(columns, [table_index, *compute_shard_stats(table, shard)]))
                for shard in batch[0].to_pylist()
                for table_index, table in enumerate(tables)
                if shard < table.shards
            ]
            yield pa.RecordBatch.from_pylist(rows)

    shard_ids = spark.range(max(table.shards for table in tables))
    shard_stats = shard_ids.mapInArrow(
        scan_shards, ", ".join(f"{name} long" for name in columns)
    )
    totals = shard_stats.groupBy("table").agg(*map(F.sum, columns[1:]))
    return [row[1:] for row in sorted(totals.collect())]
