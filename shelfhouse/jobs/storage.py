"""Reclaim storage used by the superseded files of overwritten tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from shelfhouse.jobs.audits import row_counts
from shelfhouse.parallel import run_concurrently
from shelfhouse.sources.warehouse import Table, Warehouse


def reclaim_storage(
    spark: SparkSession, location: str, name: str | None = None
) -> None:
    """Delete superseded files written by this process in the warehouse at ``location``.

    Table contents and load history are preserved. Files left by earlier processes are never
    deleted; ``Warehouse.unused_folders`` lists them. Do not run this while a job is still reading
    a replaced table.
    """
    warehouse = Warehouse(spark, location, name)
    run_concurrently(spark, warehouse.reclaim, warehouse.tables())


def storage_report(
    warehouse: Warehouse, tables: Iterable[Table] | None = None
) -> DataFrame:
    """Return each table's ``row_count`` and ``superseded_files`` count as of this call."""
    tables = warehouse.tables() if tables is None else list(tables)
    file_counts = map_from_arrays(
        lit([table.name for table in tables]),
        lit([len(warehouse.superseded_files(table)) for table in tables]),
    )
    superseded_count = file_counts[col("table_name")].cast("long")
    return row_counts(warehouse, tables).withColumn(
        "superseded_files", superseded_count
    )
