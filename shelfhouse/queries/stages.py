"""Queries that inspect staged files, load them into Bronze and audit the loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfhouse.jobs.bronze import (
    BOOK_CSV,
    INCREMENT_FILE,
    append_stage,
    load_new_files,
    load_stage,
    quarantine_stage,
)
from shelfhouse.model import RAW_BOOKS, REJECTED_RECORDS
from shelfhouse.operators.joins import union_all
from shelfhouse.queries import common
from shelfhouse.sources.csv_records import build_load_report
from shelfhouse.sources.inputs import read_input
from shelfhouse.sources.scratch import materialize, create_scratch_folder
from shelfhouse.sources.stage import create_stage, write_uploads, list_files, scan_lines
from shelfhouse.sources.warehouse import Warehouse


def _land_all_stages(spark: SparkSession, data_dir: str) -> str:
    root = create_scratch_folder(spark)
    write_uploads(read_input(spark, data_dir, "stage_files"), root)
    return root


def stage_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all staged files, including empty ones, with their sizes in bytes."""
    return list_files(spark, _land_all_stages(spark, data_dir)).drop(
        "path", "modified_at"
    )


def stage_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of every staged file, to inspect uploads without loading them."""
    return scan_lines(spark, _land_all_stages(spark, data_dir))


def bronze_load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files in the initial stage into Bronze, skipping malformed records."""
    (stage,) = common.land_stages(spark, data_dir, common.FIRST_STAGE)
    warehouse = Warehouse.temporary(spark)
    load_stage(warehouse, stage)
    return warehouse.read(RAW_BOOKS)


def bronze_append_named_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incremental files to Bronze, matching the exact file name to exclude drafts."""
    (stage,) = common.land_stages(spark, data_dir, common.INCREMENT_STAGE)
    warehouse = common.create_bronze_warehouse(spark, data_dir)
    append_stage(warehouse, stage, common.INCREMENT)
    return warehouse.read(RAW_BOOKS)


def bronze_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial load's quarantined records, with their raw text and rejection reason."""
    (stage,) = common.land_stages(spark, data_dir, common.FIRST_STAGE)
    warehouse = Warehouse.temporary(spark)
    quarantine_stage(warehouse, stage)
    return warehouse.read(REJECTED_RECORDS).drop("file_name")


def bronze_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded and rejected record counts for each file in the initial stage."""
    (stage,) = common.land_stages(spark, data_dir, common.FIRST_STAGE)
    files = materialize(list_files(spark, stage))
    return build_load_report(files, BOOK_CSV.read(files))


def bronze_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same batch load four times and report the rows loaded per run and file.

    Uploads with an odd id land before the first run and the rest before the second. The third
    run finds no new files, and the fourth runs after Bronze is truncated.
    """
    uploads = read_input(spark, data_dir, "stage_files")
    root = create_scratch_folder(spark)
    file_filters = {common.FIRST_STAGE: None, common.INCREMENT_STAGE: INCREMENT_FILE}
    stages = {
        create_stage(spark, root, stage): name for stage, name in file_filters.items()
    }
    warehouse = Warehouse.temporary(spark)

    def run_load(run_no: int) -> DataFrame:
        return load_new_files(warehouse, stages, "batch").select(
            lit(run_no).alias("run_no"), "*"
        )

    is_odd = col("file_id") % 2 != 0
    write_uploads(uploads.filter(is_odd), root)
    reports = [run_load(1)]
    write_uploads(uploads.filter(~is_odd), root)
    reports += [run_load(2), run_load(3)]
    warehouse.replace(RAW_BOOKS, warehouse.read(RAW_BOOKS).limit(0))
    return union_all([*reports, run_load(4)])
