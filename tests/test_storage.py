"""Tests that reclaiming storage preserves table data and deletes only files this process wrote."""

import shutil
from pathlib import Path

import pytest

from shelfhouse import Table, Warehouse
from shelfhouse.jobs.storage import reclaim_storage
from shelfhouse.model import LONG, columns
from shelfhouse.queries.warehouse import warehouse_reclaim_storage
from shelfhouse.queries.warehouse_sql import ROW_COUNTS_AFTER_ALL_DELIVERIES
from shelfhouse.sources import folders
from shelfhouse.sources.files import to_local_path
from shelfhouse.sources.scratch import materialize, release
from tests.compare import assert_same_rows, run_sql

NUMBERS = Table("gold", "numbers", columns(id=LONG))


def test_reclaim_storage_preserves_rows_and_removes_superseded_files(
    spark, awkward_dir
):
    rows = warehouse_reclaim_storage(spark, awkward_dir).collect()
    _, row_counts = run_sql(awkward_dir, ROW_COUNTS_AFTER_ALL_DELIVERIES)
    expected = [(name, n, n, n, name.startswith("gold"), 0) for name, n in row_counts]
    assert_same_rows(
        [(*row[:4], row.superseded_before > 0, row[5]) for row in rows], expected
    )


def test_reclaim_storage_keeps_unrelated_files_and_files_from_earlier_processes(
    spark, warehouse
):
    for num_rows in (1, 2, 3):
        warehouse.replace(NUMBERS, spark.range(0, num_rows, 1, 1))
    warehouse.append_once(NUMBERS, "more", spark.range(3, 4, 1, 1))
    warehouse.update_once(NUMBERS, "doubled", lambda df: df.selectExpr("2 * id AS id"))
    oldest_dir, second_oldest_dir, *_ = (
        Path(to_local_path(path)) for path in warehouse.unused_folders(NUMBERS)
    )
    unowned_dir = shutil.copytree(
        oldest_dir, oldest_dir.with_name("000000.replace.first")
    )
    (oldest_dir / "notes.txt").write_text("not the warehouse's")

    reclaim_storage(spark, warehouse.location)
    assert [
        Path(to_local_path(path)).parent for path in warehouse.superseded_files(NUMBERS)
    ] == [unowned_dir]
    assert (oldest_dir / "notes.txt").exists() and not second_oldest_dir.exists()
    reopened_warehouse = Warehouse(spark, warehouse.location)
    reopened_warehouse.append_once(NUMBERS, "more", spark.range(9))
    assert_same_rows(
        spark.table(reopened_warehouse.sql_name(NUMBERS)).select("id"),
        zip([0, 2, 4, 6]),
    )


def test_only_owned_scratch_folders_are_removed(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    data_file = Path(to_local_path(materialized_df.inputFiles()[0]))
    release(materialized_df)
    assert not data_file.exists()
    with pytest.raises(PermissionError):
        folders.remove_from_owned_folder(spark, str(tmp_path))
