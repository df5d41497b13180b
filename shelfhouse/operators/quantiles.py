"""Approximate weighted quantiles, which Spark's built-in sketches do not support."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, when, xxhash64


def weighted_quantiles(
    df: DataFrame,
    group_column: str,
    probabilities: Mapping[str, float],
    accuracy: int = 1000,
    salts: int = 1024,
) -> DataFrame:
    """Compute ``total_weight`` and the named quantiles of ``value`` by ``weight`` for each group.

    Each quantile is an actual value from its group, with a rank error below ``1 / accuracy`` of the
    total weight. Values are salted, and each salt bucket is compressed to ``accuracy`` equal-weight
    bins. Only those bins are merged in a single task, regardless of the group's cardinality.
    """

    def cumulative_fraction(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        return F.sum("weight").over(window.orderBy("value")) / F.sum("weight").over(
            window
        )

    bins = (
        df.groupBy(group_column, "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("salt", pmod(xxhash64("value"), lit(salts)))
        .withColumn("slice", ceil(cumulative_fraction(group_column, "salt") * accuracy))
        .groupBy(group_column, "salt", "slice")
        .agg(F.min("value").alias("value"), F.sum("weight").alias("weight"))
    )
    quantiles = (
        F.min(when(col("reached") >= probability, col("value"))).alias(name)
        for name, probability in probabilities.items()
    )
    cdf = bins.withColumn("reached", cumulative_fraction(group_column))
    return cdf.groupBy(group_column).agg(
        F.sum("weight").alias("total_weight"), *quantiles
    )
