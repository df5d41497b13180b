"""Partitioning and broadcast heuristics based on estimated scan size."""

import math

from pyspark.sql import DataFrame, SparkSession

TINY_SCAN_BYTES = 64 << 10
SMALL_SCAN_BYTES = 128 << 20
# This much stored text still fits in memory after being exploded to one row per word.
PORTION_BYTES = 6 << 20

_BYTES_WORTH_A_TASK = 256 << 10
_FULL_TASK_BYTES = 64 << 20
# Spark reports Long.MaxValue when it has no size estimate.
_UNKNOWN_BYTES = (1 << 63) - 1


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file scan is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that a full shuffle is cheap."""
    return _estimate_size_bytes(df) < SMALL_SCAN_BYTES


def _total_scan_bytes(rows: DataFrame) -> int:
    """Return the total size of the leaf scans in the query plan of ``rows``.

    Spark estimates a join as the product of its sides, so estimates for derived data are unreliable.
    """
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the leaf scans of ``rows`` total less than ``SMALL_SCAN_BYTES``."""
    return _total_scan_bytes(rows) < SMALL_SCAN_BYTES


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for a step that explodes ``rows`` and then sorts or groups them.

    Spark sizes partitions by input bytes, not by their expanded size. This count scales with the
    leaf scans of ``rows`` to keep per-task memory bounded, and also makes use of idle cores. It is
    never 1, because Spark would then drop downstream shuffles and run those steps in one task too.
    """
    size_bytes = _total_scan_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions(rows.sparkSession)
    return max(
        2,
        min(cores, size_bytes // _BYTES_WORTH_A_TASK),
        math.ceil(size_bytes / PORTION_BYTES),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within ``TINY_SCAN_BYTES`` or the broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimate_size_bytes(df) <= max(threshold, TINY_SCAN_BYTES)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan to increase parallelism before expensive per-row work.

    A Parquet row group is read by one task, so a table with only one or two leaves most cores idle.
    A scan large enough to give every core a full partition is returned unchanged.
    """
    size_bytes = _estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= cores * _FULL_TASK_BYTES:
        return df
    num_partitions = min(cores, size_bytes // _BYTES_WORTH_A_TASK)
    return (
        df.repartition(num_partitions) if num_partitions > len(df.inputFiles()) else df
    )
