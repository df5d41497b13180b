"""Load staged CSV files into Bronze, quarantine invalid records and enrich the loaded data."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from shelfhouse.model import (
    BOOK_RECORD_SCHEMA,
    ENRICHMENT_SCHEMA,
    RAW_BOOKS,
    REJECTED_RECORDS,
    TEXT,
    columns,
)
from shelfhouse.operators.joins import union_all
from shelfhouse.plans.enrichment import Enricher
from shelfhouse.sources.csv_records import CsvFormat, filter_accepted, filter_rejected
from shelfhouse.sources.scratch import materialize
from shelfhouse.sources.stage import list_files
from shelfhouse.sources.warehouse import FileSource, Warehouse

BOOK_CSV = CsvFormat(BOOK_RECORD_SCHEMA)

# File name for incremental uploads. The same stage also contains drafts under other names.
INCREMENT_FILE = "book_incremental.csv"


def read_valid_records(files_df: DataFrame) -> FileSource:
    """Return a source that reads the valid records from the listed files."""
    return FileSource(
        files_df, lambda manifest_df: filter_accepted(BOOK_CSV.read(manifest_df))
    )


def filter_unloaded_files(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter a file listing to the paths not loaded since Bronze was last reset."""
    loaded_df = warehouse.source_files(RAW_BOOKS)
    return (
        df
        if loaded_df is None
        else df.join(loaded_df, "path", "left_anti").select(df.columns)
    )


def get_load_ids(warehouse: Warehouse, load_name: str) -> list[str]:
    """Return the load ids that ``append_files`` assigned for ``load_name``, oldest first."""
    load_id_pattern = re.compile(rf"{re.escape(load_name)}(_part\d+)?")
    return list(filter(load_id_pattern.fullmatch, warehouse.loads(RAW_BOOKS)))


def load_stage(warehouse: Warehouse, stage: str) -> None:
    """Create or overwrite Bronze with the valid records from every file in the stage."""
    warehouse.replace(RAW_BOOKS, read_valid_records(list_files(warehouse.spark, stage)))


def append_files(
    warehouse: Warehouse, files_df: DataFrame, load_name: str
) -> str | None:
    """Append valid records from the listed files to Bronze, skipping files already loaded.

    Returns the load id, or None if there are no new files. The id is ``load_name`` for the first
    load, then ``<load_name>_part2`` and so on for later loads with the same name.
    """
    new_files_df = materialize(filter_unloaded_files(warehouse, files_df))
    if new_files_df.isEmpty():
        return None
    load_count = len(get_load_ids(warehouse, load_name))
    load_id = f"{load_name}_part{load_count + 1}" if load_count else load_name
    warehouse.append_once(RAW_BOOKS, load_id, read_valid_records(new_files_df))
    return load_id


def append_stage(
    warehouse: Warehouse,
    stage: str,
    load_name: str,
    file_name: str | None = INCREMENT_FILE,
) -> str | None:
    """Call ``append_files`` on the staged files that match ``file_name``."""
    return append_files(
        warehouse, list_files(warehouse.spark, stage, file_name), load_name
    )


def load_new_files(
    warehouse: Warehouse, stages: Mapping[str, str | None], load_name: str
) -> DataFrame:
    """Append new files from several stages, each mapped to a file name or None for all files.

    Records retain their source ``path``. Returns each file's ``status`` (taken or skipped) and
    ``rows_added``, plus the total ``bronze_rows`` after the load, all read from the stored data.
    """
    files_df = materialize(
        union_all(list_files(warehouse.spark, *item) for item in stages.items())
    )
    warehouse.create(RAW_BOOKS)
    warehouse.add_columns(RAW_BOOKS, columns(path=TEXT))
    load_id = append_files(warehouse, files_df, load_name)

    loaded_df = (
        warehouse.source_files(RAW_BOOKS, [load_id]) if load_id else files_df.limit(0)
    )
    counts_df = (
        warehouse.read(RAW_BOOKS, [load_id] if load_id else []).groupBy("path").count()
    )
    status_df = loaded_df.select("path", lit("taken").alias("status")).join(
        counts_df, "path", "left"
    )
    return files_df.join(status_df, "path", "left").select(
        "file_id",
        coalesce("status", lit("skipped")).alias("status"),
        coalesce("count", lit(0)).alias("rows_added"),
        lit(warehouse.read(RAW_BOOKS).count()).cast("long").alias("bronze_rows"),
    )


def quarantine_stage(
    warehouse: Warehouse, stage: str, file_name: str | None = None
) -> None:
    """Store the stage's invalid records with their rejection reasons so they can be fixed."""
    files_df = materialize(list_files(warehouse.spark, stage, file_name))
    warehouse.replace(REJECTED_RECORDS, filter_rejected(BOOK_CSV.read(files_df)))


def enrich_bronze(warehouse: Warehouse, enricher: Enricher) -> None:
    """Add a sentiment score and a summary to every Bronze record that has a description.

    Only loads added since the last run are read and rewritten.
    """
    warehouse.add_columns(RAW_BOOKS, ENRICHMENT_SCHEMA)
    warehouse.update_once(RAW_BOOKS, "enrich", enricher)
