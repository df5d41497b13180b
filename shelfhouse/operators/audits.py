"""Data quality checks: row counts, key constraints, column profiles and snapshot diffs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from shelfhouse.functions.digests import text_digest

_SHORT_TEXT_BYTES = 31


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend a literal string column to ``df`` for each label."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def check_primary_key(table: DataFrame, key: str) -> DataFrame:
    """Return one row: ``row_count``, ``null_keys`` and ``repeated_keys`` (duplicated key count)."""
    key_counts = table.groupBy(key).count()
    return key_counts.agg(
        _count_rows_where(lit(True)).alias("row_count"),
        _count_rows_where(col(key).isNull()).alias("null_keys"),
        count_if(col(key).isNotNull() & (col("count") > 1)).alias("repeated_keys"),
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row: ``row_count``, ``null_keys`` and ``orphan_rows`` (key not in ``parent``).

    The tables are unioned and aggregated instead of joined, so hot keys are counted by map-side
    partial aggregation.
    """
    child_keys = child.select(key, lit(False).alias("declared"))
    parent_keys = parent.select(key, lit(True).alias("declared"))
    key_counts = (
        child_keys.unionByName(parent_keys)
        .groupBy(key)
        .agg(
            count_if(~col("declared")).alias("count"),
            F.max("declared").alias("declared"),
        )
    )
    return key_counts.agg(
        _count_rows_where(lit(True)).alias("row_count"),
        _count_rows_where(col(key).isNull()).alias("null_keys"),
        _count_rows_where(col(key).isNotNull() & ~col("declared")).alias("orphan_rows"),
    )


def _profile_cell(column: StructField) -> Column:
    value, length = col(column.name), lit(None)
    if isinstance(column.dataType, StringType):
        length = F.length(value)
    elif isinstance(column.dataType, NumericType):
        value = when(value == 0, 0).otherwise(value)
    text = value.cast("string")
    digest = when(octet_length(text) > _SHORT_TEXT_BYTES, text_digest(text))
    return struct(
        lit(column.name).alias("column_name"),
        digest.otherwise(text.cast("binary")).alias("identity"),
        length.cast("long").alias("length"),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count``, exact ``distinct_count`` and ``max_length`` per column.

    The table is scanned once, and long strings are shuffled as digests. 0.0 and -0.0 count as the
    same value.
    """
    cells = table.select(inline(array(*map(_profile_cell, table.schema))))
    value_counts = cells.groupBy("column_name", "identity").agg(
        count("*").alias("count"), F.max("length").alias("length")
    )
    column_names = table.sparkSession.range(1).select(
        explode(lit(table.columns)).alias("column_name")
    )
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            _count_rows_where(lit(True)).alias("row_count"),
            _count_rows_where(col("identity").isNull()).alias("null_count"),
            count("identity").alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
    )


def diff_snapshots(
    snapshots: Mapping[str, DataFrame], key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two snapshots of a table, each unique on ``key``.

    The result has the key and one struct of ``compare_columns`` per snapshot, named after that
    snapshot. The struct is null if the snapshot lacks the key. The comparison is null-safe.
    """
    left, right = (
        df.select(key, struct(*compare_columns).alias(name))
        for name, df in snapshots.items()
    )
    left_values, right_values = map(col, snapshots)
    return left.join(right, key, "full").filter(~left_values.eqNullSafe(right_values))
