"""Skew-resistant joins, and Bloom filter pruning for joins against very large tables."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfhouse.functions.columns import get_comparable_columns, get_unused_column_name
from shelfhouse.sources.scans import (
    fits_broadcast,
    is_small,
    has_small_input,
    shuffle_partitions,
)
from shelfhouse.sources.scratch import materialize

# Maps the hash of each hot key to its number of salt buckets.
SaltCounts = Mapping[int, int]

_FINEST_SPLIT = 4096
_COUNTED_SHARE = 0.05
_SALTS_PER_TASK = 8
_FILTER_WORDS = 1 << 21
# At this many keys per 64-bit word, the Bloom filter's false positive rate reaches 50%.
_KEYS_PER_FULL_WORD = 40


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _hash_join_key(rows: DataFrame, key: str) -> Column:
    """Hash the join key, cast to its type in ``rows`` so that both sides hash identically."""
    return xxhash64(col(key).cast(rows.schema[key].dataType.simpleString()))


def _compute_salt_counts(rows: DataFrame, key: str) -> SaltCounts:
    """Compute a salt count for each key with more rows than the average shuffle partition.

    Key hashes are counted in a single pass. Salting does not affect the join result, so a sample
    is sufficient for large tables.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    key_hashes = rows.select(_hash_join_key(rows, key).alias("key"))
    counts = (
        (key_hashes if has_small_input(rows) else key_hashes.sample(_COUNTED_SHARE, 0))
        .groupBy("key")
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    shares = counts.select("key", (col("count") / total).alias("share"))
    hot_keys = shares.filter(col("share") > 1 / min(num_partitions, _FINEST_SPLIT))
    return {
        key: math.ceil(_SALTS_PER_TASK * num_partitions * share)
        for key, share in hot_keys.collect()
    }


def get_salt_counts(rows: DataFrame, key: str) -> SaltCounts:
    """Return salt counts for the hot keys, or none if the input is too small for skew to matter."""
    return {} if has_small_input(rows) else _compute_salt_counts(rows, key)


def join_salted(
    rows: DataFrame, other: DataFrame, key: str, salts: SaltCounts, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    ``salts`` may come from any table with a key distribution similar to ``rows``, such as its
    source scan. Only the hot-key rows of ``other`` are replicated. The salt depends on a row's
    values and partition id but not on row order, so it is deterministic across task retries.
    """
    if not salts:
        return rows.join(other, key, how)
    key_hash = _hash_join_key(rows, key)
    hot_hashes = list(salts)
    salt_count_map = map_from_arrays(
        lit(hot_hashes).cast("array<long>"), lit(list(salts.values()))
    )
    num_salts = when(key_hash.isin(hot_hashes), salt_count_map[key_hash]).otherwise(1)
    salt_column = get_unused_column_name("salt", rows, other)
    row_hash = F.hash(spark_partition_id(), *get_comparable_columns(rows))
    salted = rows.withColumn(salt_column, pmod(row_hash, num_salts))
    replicated = other.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, salt_column], how).drop(salt_column)


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized dimension table (inner, left, semi or anti).

    The dimension is broadcast if it is small enough. Otherwise, hot keys are salted.
    """
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), key, how)
    return join_salted(rows, dimension, key, _compute_salt_counts(rows, key), how)


def join_and_repartition(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    partition_column: str,
    num_partitions: int,
) -> DataFrame:
    """Run an inner ``join_dimension``, with the result partitioned by ``partition_column``.

    Intended for dimensions with many rows per key. If the dimension's keys can be broadcast,
    unmatched rows are dropped before the shuffle. If the whole dimension can, the remaining rows
    are repartitioned before the join fans them out.
    """
    keys = dimension.select(key)
    can_broadcast = fits_broadcast(dimension)
    keys = keys if can_broadcast else materialize(keys.distinct())
    if fits_broadcast(keys):
        rows = join_dimension(rows, keys, key, "left_semi")
    if can_broadcast:
        return join_dimension(
            rows.repartition(num_partitions, partition_column), dimension, key
        )
    return join_dimension(rows, dimension, key).repartition(
        num_partitions, partition_column
    )


def join_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    key: str,
    how: str = "inner",
    salts: SaltCounts | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with one row per ``key``, spreading hot keys across tasks.

    Large inputs are salted, using ``salts`` if provided. Small ones rely on adaptive query
    execution (AQE). AQE splits a skewed join only if both sides come directly from a shuffle, but
    an aggregate is already partitioned by its key. The no-op ``greatest(key, key)`` hides that
    partitioning from the planner.
    """
    salts = get_salt_counts(rows, key) if salts is None else salts
    return join_salted(
        rows, aggregates.withColumn(key, greatest(key, key)), key, salts, how
    )


def _bloom_filter_slot(key: str) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of the two bits it sets."""
    key_hash = xxhash64(key)

    def get_bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    return pmod(key_hash, lit(_FILTER_WORDS)), get_bit_mask(40).bitwiseOR(
        get_bit_mask(50)
    )


def _would_saturate_bloom_filter(keys: DataFrame) -> bool:
    if has_small_input(keys):
        return False
    distinct_count = keys.agg(approx_count_distinct(xxhash64(*keys.columns))).first()[0]
    return distinct_count > _FILTER_WORDS * _KEYS_PER_FULL_WORD


def split_by_keys(
    table: DataFrame, lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into rows that may match ``lookup_keys`` and rows that cannot.

    The keys are aggregated into a Bloom filter of at most ``_FILTER_WORDS`` rows of two integers,
    so it can be broadcast regardless of the key count. The table is scanned but not shuffled, and
    a subsequent exact join only has to shuffle the first DataFrame. If the filter is not worth its
    cost, because the table is small or the keys would saturate it, all rows go in the first one.
    """
    if is_small(table) or _would_saturate_bloom_filter(lookup_keys.select(key)):
        return table, table.filter(lit(False))
    word_index, mask = _bloom_filter_slot(key)
    bloom = lookup_keys.select(col(key).cast(table.schema[key].dataType.simpleString()))
    bloom = broadcast(
        bloom.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == bloom["_word"]) & (
        bloom["_bits"].bitwiseAND(mask) == mask
    )
    return table.join(bloom, might_contain, "left_semi"), table.join(
        bloom, might_contain, "left_anti"
    )


def prefilter_by_keys(table: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Filter a materialized table to rows matching ``lookup_keys``, allowing false positives."""
    return split_by_keys(table, lookup_keys, key)[0]
