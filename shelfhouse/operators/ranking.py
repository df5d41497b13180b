"""Ranking and top-N selection, overall or per group."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from shelfhouse.operators.joins import join_dimension

RANK = "rank_no"


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last. Strings sort by code point."""
    return [asc_nulls_last(column) for column in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [desc_nulls_last(column) for column in columns]


def with_rank(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Prepend a 1-based row number as the rank.

    The window runs in a single task, so use this only on small results, such as a top-N or one row
    per language or decade.
    """
    return df.select(row_number().over(Window.orderBy(*order_by)).alias(RANK), "*")


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank. Each task emits only its local top ``n``."""
    return with_rank(df.orderBy(*order_by).limit(n), order_by)


def top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank.

    To avoid skew, each input partition is first reduced to its local top rows per group. For small
    ``n``, Spark does this before the shuffle with its window group limit optimization. Otherwise it
    is done explicitly, using the partition id as a salt.
    """

    def rank_and_limit(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(RANK, rank).filter(col(RANK) <= n)

    if n > _get_window_group_limit_threshold(df):
        salted = df.withColumn("_salt", spark_partition_id())
        df = rank_and_limit(salted, [*group_columns, "_salt"]).drop("_salt", RANK)
    return rank_and_limit(df, group_columns)


def top_n_by_group_limits(
    df: DataFrame, limits: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Return the ranked top rows of each group. ``limits`` has each group's key and ``limit``.

    Spark can push only a constant limit below the shuffle. Groups with small limits are therefore
    first reduced to the largest such limit, and only the other groups take the slower salted path.
    """
    (key,) = (name for name in limits.columns if name != "limit")
    is_small = col("limit") <= _get_window_group_limit_threshold(df)
    max_limits = dict(limits.groupBy(is_small).max("limit").dropna().collect()) or {
        True: 1
    }
    with_limits = join_dimension(df, limits, key)
    ranked_dfs = (
        top_n_per_group(
            with_limits.filter(is_small == small_flag), [key], order_by, max_limit
        )
        for small_flag, max_limit in sorted(max_limits.items())
    )
    return (
        reduce(DataFrame.union, ranked_dfs)
        .filter(col(RANK) <= col("limit"))
        .drop("limit")
    )


def _get_window_group_limit_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def first_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_columns, order_by, 1).drop(RANK)
