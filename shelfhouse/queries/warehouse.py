"""Queries that run end-to-end warehouse loads and report on the resulting tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.jobs.audits import row_counts
from shelfhouse.jobs.bronze import load_stage
from shelfhouse.jobs.loads import full_load, run_incremental_load, promote_load, rebuild
from shelfhouse.jobs.reporting import run_full_pipeline
from shelfhouse.jobs.silver import extend_silver
from shelfhouse.jobs.storage import reclaim_storage, storage_report
from shelfhouse.model import CORE_TABLES, DIMENSIONS, RAW_BOOKS
from shelfhouse.operators.audits import prepend_labels
from shelfhouse.queries import common
from shelfhouse.sources.warehouse import Warehouse

_STAGES = (common.FIRST_STAGE, common.INCREMENT_STAGE)


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze, Silver and Gold from the initial stage and return each table's row count."""
    (stage,) = common.land_stages(spark, data_dir, common.FIRST_STAGE)
    return full_load(Warehouse.temporary(spark), stage)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load on a populated warehouse and return row counts before and after."""
    initial_stage, incremental_stage = common.land_stages(spark, data_dir, *_STAGES)
    warehouse = Warehouse.temporary(spark)
    load_stage(warehouse, initial_stage)
    rebuild(warehouse)
    return run_incremental_load(warehouse, incremental_stage, common.INCREMENT)


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both loads, enrichment and indexing, then return the main reports and search results."""
    stages = common.land_stages(spark, data_dir, *_STAGES)
    return run_full_pipeline(
        Warehouse.temporary(spark), *stages, common.create_enricher(spark, data_dir)
    )


def warehouse_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt an incremental load after the dimensions, resume and replay it.

    Each attempt reopens the warehouse, so it relies only on persisted state. The row counts
    after both attempts match those of a single uninterrupted run.
    """
    incoming_books = common.incoming_books(spark, data_dir)
    interrupted_warehouse = common.create_full_warehouse(spark, data_dir)
    interrupted_warehouse.append_once(RAW_BOOKS, common.INCREMENT, incoming_books)
    appended_books = interrupted_warehouse.read(RAW_BOOKS, [common.INCREMENT])
    extend_silver(interrupted_warehouse, appended_books, common.INCREMENT, DIMENSIONS)

    def rerun_load(phase: str) -> DataFrame:
        warehouse = Warehouse(spark, interrupted_warehouse.location)
        warehouse.append_once(RAW_BOOKS, common.INCREMENT, incoming_books)
        promote_load(warehouse, common.INCREMENT)
        return prepend_labels(row_counts(warehouse).drop("layer"), moment=phase)

    return rerun_load("resumed").unionByName(rerun_load("replayed"))


def warehouse_reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery, reclaim storage and replay the last delivery. Report counts per phase."""
    warehouse = common.create_full_warehouse(spark, data_dir)
    deliveries = list(common.read_deliveries(spark, data_dir).items())

    def apply_loads(loads: list[tuple[str, DataFrame]]) -> None:
        for load_id, df in loads:
            warehouse.append_once(RAW_BOOKS, load_id, df)
            promote_load(warehouse, load_id)

    def get_counts(phase: str) -> DataFrame:
        report = storage_report(warehouse, CORE_TABLES).drop("layer")
        return report.toDF("table_name", f"rows_{phase}", f"superseded_{phase}")

    apply_loads(deliveries)
    before = get_counts("before")
    reclaim_storage(spark, warehouse.location)
    after = get_counts("after")
    apply_loads(deliveries[-1:])
    row_count_cols = "rows_before", "rows_after", "rows_replayed"
    counts = before.join(after, "table_name").join(get_counts("replayed"), "table_name")
    return counts.select(
        "table_name", *row_count_cols, "superseded_before", "superseded_after"
    )
