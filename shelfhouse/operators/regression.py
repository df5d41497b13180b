"""Ridge regression on sets of terms."""

from collections.abc import Callable

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    pmod,
    spark_partition_id,
    stddev_pop,
    xxhash64,
)

from shelfhouse.sources.scans import estimate_num_partitions

HASHED_FEATURES = 1 << 16
# Training stops when 20 more iterations cut the loss by less than this fraction of the initial loss.
TOLERANCE = 1e-3
MOST_PASSES = 10_000


def with_features(
    rows: DataFrame, terms: Column, size: int = HASHED_FEATURES
) -> DataFrame:
    """Add ``features``, an L2-normalized binary vector of ``terms``.

    Feature hashing keeps the model size fixed regardless of the vocabulary size.
    """
    hasher = HashingTF(
        numFeatures=size, binary=True, inputCol="_terms", outputCol="_present"
    )
    normalizer = Normalizer(inputCol="_present", outputCol="features")
    hashed = hasher.transform(rows.withColumn("_terms", terms))
    return normalizer.transform(hashed).drop("_terms", "_present")


def with_pooled_features(
    rows: DataFrame, key: str, terms: Column, size: int = HASHED_FEATURES
) -> DataFrame:
    """Return one row per ``key``, with ``features`` built from the union of its rows' terms.

    Terms are hashed before aggregation, which bounds the set size per key. They are pre-aggregated
    per input partition, so no single task processes all rows of a hot key. Rows are shuffled before
    their terms are exploded, so each task explodes only its own partition.
    """
    num_partitions = estimate_num_partitions(rows)
    term_hash = pmod(xxhash64("term"), lit(8 * size))
    salted = rows.withColumn("_part", spark_partition_id()).repartition(
        num_partitions, key, "_part"
    )
    exploded = salted.select(
        key, "_part", explode_outer(array_distinct(terms)).alias("term")
    )
    partial_sets = exploded.groupBy(key, "_part").agg(
        collect_set(term_hash).alias("pooled")
    )
    key_terms = partial_sets.repartition(num_partitions, key).select(
        key, explode("pooled").alias("term")
    )
    term_sets = key_terms.groupBy(key).agg(collect_set("term").alias("pooled"))
    return with_features(term_sets, col("pooled"), size).drop("pooled")


def fit_ridge(training: DataFrame, penalty: float) -> Callable[[DataFrame], DataFrame]:
    """Fit a ridge regression on materialized rows of ``features``, ``label`` and ``weight``.

    Returns a function that adds ``prediction``, which is null if the training set was empty.
    ``penalty`` is in units of sample weight, so its effect decreases as the training set grows.
    """
    total_weight, label_mean, label_stddev = training.agg(
        F.sum("weight"), avg("label"), stddev_pop("label")
    ).first()
    if not label_stddev:
        return lambda df: df.withColumn("prediction", lit(label_mean).cast("double"))

    # Spark divides the loss by the total weight and the penalty by the label's standard deviation.
    regression = LinearRegression(
        weightCol="weight",
        regParam=penalty * label_stddev / total_weight,
        standardization=False,
        solver="l-bfgs",
        tol=TOLERANCE,
        maxIter=MOST_PASSES,
    )
    model = regression.fit(training)
    if model.summary.totalIterations >= MOST_PASSES:
        raise ArithmeticError(
            f"the regression did not converge in {MOST_PASSES} passes"
        )
    return model.transform
