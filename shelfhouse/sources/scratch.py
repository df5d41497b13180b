"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.sources import folders

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that all executors can access. It is deleted on application exit."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return folders.make_temporary_folder(spark, shared_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage, and the result survives executor loss. Spark also knows its actual
    size, and so broadcasts it exactly when it is small enough.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a result of ``materialize``. It must not be read afterwards."""
    folders.remove_from_owned_folder(
        materialized_df.sparkSession, _materialized_folders.pop(materialized_df)
    )
