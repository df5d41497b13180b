"""Shared Spark helpers for the corpus operators: batching, row keys and training samples."""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfhouse.functions.columns import named, get_unused_column_name
from shelfhouse.operators.joins import join_dimension, split_by_keys
from shelfhouse.sources.scans import fits_broadcast
from shelfhouse.sources.scratch import materialize

_MAX_SLICE_SIZE = 2 << 20


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit(""))


def iter_slices(
    values: pa.Array, max_size: int = _MAX_SLICE_SIZE
) -> Iterator[pa.Array]:
    """Yield slices of a string or list array, each with at most ``max_size`` bytes or elements.

    A value that exceeds the limit gets its own slice. Spark sizes batches by row count, so slicing
    by size keeps a task's memory usage steady regardless of value length.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = np.concatenate([[0], np.cumsum(lengths.to_numpy(), dtype=np.int64)])
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield values[start:stop]
        start = stop


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``source`` in an Arrow UDF.

    ``compute`` takes a slice of ``source`` and returns its results keyed by column name. Only
    ``source``, which must not be null, is sent to Python. Columns of ``df`` that share a name with
    a result are replaced, and all others are unchanged.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                results = compute(chunk)
                columns = [
                    pa.array(results[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    struct_column = get_unused_column_name("results", df)
    return _flatten_struct(
        df.withColumn(struct_column, compute_udf(source)), struct_column
    )


def _flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    fields = df.schema[struct_column].dataType.names
    return df.withColumns({name: col(struct_column)[name] for name in fields}).drop(
        struct_column
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Null ids sort last."""
    return struct(
        named(id_column).isNull().alias("has_no_id"),
        named(id_column).alias("id"),
        xxhash64(sanitise_text(text_column)).alias("text_hash"),
    )


def join_results(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join the materialised ``results_df`` on its ``key`` column, adding its other columns.

    ``results_df`` must have one row per key. If it is too large to broadcast, a Bloom filter on
    its keys keeps most unmatched rows, and their texts, out of the shuffle.
    """
    join_key = get_unused_column_name("key", df)
    struct_column = get_unused_column_name("findings", df)
    keyed_df = df.withColumn(join_key, key)
    values = struct(*(name for name in results_df.columns if name != "key"))
    lookup_df = results_df.select(
        col("key").alias(join_key), values.alias(struct_column)
    )
    if fits_broadcast(results_df):
        joined_df = keyed_df.join(broadcast(lookup_df), join_key, "left")
    else:
        candidates_df, unmatched_df = split_by_keys(keyed_df, lookup_df, join_key)
        joined_df = join_dimension(candidates_df, lookup_df, join_key, "left")
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return _flatten_struct(joined_df.drop(join_key), struct_column)


def sample_keys_by_hash(keys: DataFrame, max_keys: int) -> DataFrame:
    """Return the ``max_keys`` distinct values of a single-column DataFrame with the lowest hashes.

    A plain top-k would gather ``max_keys`` rows from every partition. Hashes are uniformly
    distributed, so those well above the expected cutoff are filtered out first.
    """
    keys = materialize(keys.distinct())
    key_hash = xxhash64(*keys.columns)
    fraction = (max_keys + 10 * math.sqrt(max_keys) + 30) / max(keys.count(), 1)
    return (
        keys.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys.columns)
        .limit(max_keys)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_column: str, text_column: str
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by hash, as ``id``, ``text`` and ``label``.

    ``labels`` contains the id column and ``quality`` (0 or 1). Null labels and ids are dropped.
    Duplicate ids are reduced to their mean label and their first text in sort order.
    """
    texts = docs.select(
        named(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    valid_labels = labels.select(named(id_column).alias("id"), "quality").dropna()
    matched_ids = (
        valid_labels.select("id").distinct().join(texts.select("id").distinct(), "id")
    )
    sampled_labels = valid_labels.join(
        broadcast(sample_keys_by_hash(matched_ids, max_rows)), "id"
    )
    sample = texts.join(
        broadcast(sampled_labels.groupBy("id").agg(avg("quality").alias("label"))), "id"
    )
    return sample.groupBy("id", "label").agg(F.min("text").alias("text"))
