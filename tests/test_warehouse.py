"""Tests for catalog registration, idempotent writes and recovery from interrupted writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat_ws, lit, raise_error, when

from shelfhouse import Table, Warehouse
from shelfhouse.model import LONG, TEXT, columns
from shelfhouse.parallel import run_concurrently
from shelfhouse.sources.scratch import create_scratch_folder
from tests.compare import assert_same_rows

NUMBERS = Table("bronze", "numbers", columns(id=LONG))
NOTE_SCHEMA = columns(note=TEXT)


def noted(rows):
    return rows.withColumn("note", concat_ws("", "note", lit("seen")))


def failing(rows):
    return rows.withColumn(
        "id", when(col("id") == 1, raise_error("stop")).otherwise(rows.id)
    )


def assert_warehouse_rows(warehouse, expected):
    """Assert that the warehouse, the SQL catalog and a reopened warehouse return ``expected``."""
    spark = warehouse.spark
    table_name = warehouse.sql_name(NUMBERS)
    assert_same_rows(warehouse.read(NUMBERS), expected)
    assert_same_rows(spark.table(table_name).drop("load_id"), expected)
    spark.sql(f"DROP TABLE {table_name}")
    assert_same_rows(Warehouse(spark, warehouse.location).read(NUMBERS), expected)
    assert_same_rows(
        spark.table(f"spark_catalog.{table_name}").drop("load_id"), expected
    )


def test_init_creates_bronze_silver_and_gold_schemas(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "opened")
    schema_names = {schema.name for schema in spark.catalog.listDatabases("opened_*")}
    assert schema_names == {"opened_bronze", "opened_silver", "opened_gold"}


def test_rejects_name_registered_at_another_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "taken")
    with pytest.raises(ValueError, match="another location"):
        Warehouse(spark, str(tmp_path / "other"), "taken")


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.sql_name(NUMBERS))
    with pytest.raises(ValueError, match="external"):
        warehouse.replace(NUMBERS, spark.range(1))
    assert spark.table(warehouse.sql_name(NUMBERS)).count() == 3


def test_location_can_contain_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Ann's books"))
    warehouse.replace(NUMBERS, spark.range(1))
    assert_warehouse_rows(warehouse, [(0,)])


def test_append_is_idempotent_per_load_id(spark, warehouse):
    for load_id in ("monday", "tuesday", "monday"):
        warehouse.append_once(NUMBERS, load_id, spark.range(2))
    assert warehouse.loads(NUMBERS) == ["first", "monday", "tuesday"]
    assert_warehouse_rows(warehouse, [(0,), (1,)] * 2)


@pytest.mark.parametrize("load_id", ["../up", "a.b", "it's", "", "first"])
def test_rejects_invalid_load_ids(spark, warehouse, load_id):
    with pytest.raises(ValueError):
        warehouse.append_once(NUMBERS, load_id, spark.range(1))


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="numbers"):
        warehouse.read(NUMBERS)


def test_replace_resets_loads_and_schema_but_preserves_earlier_snapshot(
    spark, warehouse
):
    warehouse.append_once(NUMBERS, "monday", spark.range(2))
    snapshot_df = warehouse.read(NUMBERS)
    warehouse.add_columns(NUMBERS, NOTE_SCHEMA)
    for start in (5, 7):
        warehouse.replace(NUMBERS, spark.range(start, start + 1))
        assert_warehouse_rows(warehouse, [(start,)])
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert len(warehouse.unused_folders(NUMBERS)) == 3


def test_update_rewrites_only_unprocessed_loads(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(1))
    warehouse.add_columns(NUMBERS, NOTE_SCHEMA)
    warehouse.update_once(NUMBERS, "note", noted)
    warehouse.append_once(NUMBERS, "later", spark.range(1, 2))
    assert_warehouse_rows(warehouse, [(0, "seen"), (1, None)])
    warehouse.add_columns(NUMBERS, NOTE_SCHEMA)
    warehouse.update_once(NUMBERS, "note", noted)
    assert_warehouse_rows(warehouse, [(0, "seen"), (1, "seen")])


def test_failed_writes_leave_table_unchanged(spark, warehouse):
    df = spark.range(0, 3, 1, 3)
    warehouse.replace(NUMBERS, df)
    for write in (
        lambda: warehouse.replace(NUMBERS, failing(df)),
        lambda: warehouse.append_once(NUMBERS, "later", failing(df)),
        lambda: warehouse.update_once(NUMBERS, "change", failing),
    ):
        with pytest.raises(PySparkException, match="stop"):
            write()
    assert_warehouse_rows(warehouse, df.collect())
    warehouse.append_once(NUMBERS, "later", df)
    assert_warehouse_rows(warehouse, df.collect() * 2)


def test_writes_without_success_marker_are_ignored(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(1))
    writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{warehouse.location}/bronze/numbers/000002.append.later")
    assert_warehouse_rows(warehouse, [(0,)])
    warehouse.append_once(NUMBERS, "later", spark.range(1, 2))
    assert_warehouse_rows(warehouse, [(0,), (1,)])


def test_rerun_updates_catalog_after_interrupted_publish(spark, warehouse):
    class FailingPublishWarehouse(Warehouse):
        def _publish(self, table, columns):
            raise InterruptedError

    warehouse.replace(NUMBERS, spark.range(1))
    warehouse.add_columns(NUMBERS, NOTE_SCHEMA)
    for job, expected in (
        (
            lambda w: w.append_once(NUMBERS, "later", spark.range(1, 2)),
            [(0, None), (1, None)],
        ),
        (lambda w: w.update_once(NUMBERS, "note", noted), [(0, "seen"), (1, "seen")]),
        (lambda w: w.replace(NUMBERS, spark.range(7, 8)), [(7,)]),
    ):
        with pytest.raises(InterruptedError):
            job(FailingPublishWarehouse(spark, warehouse.location))
        reopened_warehouse = Warehouse(spark, warehouse.location)
        job(reopened_warehouse)
        assert_warehouse_rows(reopened_warehouse, expected)


def test_scratch_folders_are_created_in_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    first_dir = Path(create_scratch_folder(spark))
    second_dir = Path(create_scratch_folder(spark))
    assert (
        first_dir != second_dir and first_dir.parent == tmp_path and first_dir.is_dir()
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    row_counts = []

    def run_job(divisor):
        row_counts.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(row_counts) == [5, 10]
