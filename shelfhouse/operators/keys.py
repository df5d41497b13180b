"""Surrogate key generation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id


def with_surrogate_keys(
    df: DataFrame, key: str, after: DataFrame | None = None
) -> DataFrame:
    """Prepend a ``key`` column of unique positive values, greater than every key in ``after``.

    Each task assigns keys from its own range, so no shuffle or second pass is needed. Keys are not
    consecutive, and the key space allows a billion tasks over the lifetime of a table. Rows are
    sorted within each partition first, so keys are deterministic across task retries.

    Keys depend on the partitioning: materialize the result before referencing them.
    """
    max_key = lit(0)
    if after is not None:
        max_key = after.agg(coalesce(F.max(key), lit(0))).scalar()
    surrogate_key = monotonically_increasing_id() + max_key + 1
    return df.sortWithinPartitions(df.columns).select(surrogate_key.alias(key), "*")
