"""Tests that streaming jobs produce the same tables regardless of batching or crash recovery."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from shelfhouse import Warehouse
from shelfhouse.jobs.bronze import append_stage, load_stage
from shelfhouse.jobs.gold import get_gold_overview
from shelfhouse.jobs.loads import full_load
from shelfhouse.model import AUTHOR_PERFORMANCE, RAW_BOOKS
from shelfhouse.plans import silver
from shelfhouse.queries import common, streams_sql
from shelfhouse.sources.inputs import read_input
from shelfhouse.streaming import loading, monitoring
from shelfhouse.streaming.feeds import publish, read_feed
from tests import example
from tests.builders import write_stage
from tests.compare import assert_matches_sql, assert_same_rows


class CrashingWarehouse(Warehouse):
    """A warehouse that crashes right after a batch's first write, before Spark commits the batch."""

    def _write(self, table, *args):
        existing_loads = self.loads(table)
        super()._write(table, *args)
        if existing_loads:
            raise InterruptedError


def replay_with_crash(warehouse, feed_dir, batches, start_query):
    """Publish each batch and run the stream, simulating a crash and restart on the second batch."""
    spark = warehouse.spark
    for batch_index, batch_df in enumerate(batches):
        publish(batch_df, str(feed_dir))
        stream_df = read_feed(spark, str(feed_dir), batch_df.schema)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query(
                    CrashingWarehouse(spark, warehouse.location), stream_df
                ).awaitTermination()
        start_query(Warehouse(spark, warehouse.location), stream_df).awaitTermination()


@pytest.fixture
def deliveries(spark, awkward_dir):
    incoming_df = common.incoming_books(spark, awkward_dir)
    return [
        incoming_df.filter(f"delivery_no {condition}")
        for condition in ("= 1", "IN (2, 5)", "= 9")
    ]


def test_deliveries_load_into_bronze_and_gold_exactly_once(
    spark, awkward_dir, deliveries, tmp_path
):
    warehouse = common.create_full_warehouse(spark, awkward_dir)
    replay_with_crash(warehouse, tmp_path, deliveries, loading.start_deliveries_to_gold)
    bronze_df = warehouse.read(RAW_BOOKS).select(RAW_BOOKS.schema.names)
    assert_same_rows(bronze_df, common.read_all_books(spark, awkward_dir))
    gold_df = warehouse.read(AUTHOR_PERFORMANCE)
    assert_matches_sql(gold_df, awkward_dir, streams_sql.STREAM_DELIVERIES_TO_GOLD)


def test_arrivals_are_enriched_exactly_once(
    spark, warehouse, awkward_dir, deliveries, tmp_path
):
    enricher = common.create_enricher(spark, awkward_dir)

    def start_query(target_warehouse, stream_df):
        return loading.start_arrival_enrichment(target_warehouse, stream_df, enricher)

    replay_with_crash(warehouse, tmp_path / "feed", deliveries, start_query)
    output_columns = [
        "delivery_no",
        "row_index",
        "book_id",
        "ai_sentiment",
        "ai_summary",
    ]
    result_df = warehouse.read(loading.ENRICHED_ARRIVALS).select(output_columns)
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_ENRICH_ARRIVALS)


def test_new_authors_are_emitted_exactly_once(
    spark, warehouse, awkward_dir, deliveries, tmp_path
):
    known_authors_df = silver.authors(common.raw_books(spark, awkward_dir))

    def start_query(target_warehouse, stream_df):
        return monitoring.start_new_author_detection(
            target_warehouse, stream_df, known_authors_df
        )

    replay_with_crash(warehouse, tmp_path / "feed", deliveries, start_query)
    result_df = warehouse.read(monitoring.NEW_AUTHORS)
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_NEW_AUTHORS)


def test_late_changes_update_daily_aggregates(
    warehouse, awkward_dir, deliveries, tmp_path
):
    replay_with_crash(
        warehouse, tmp_path / "feed", deliveries, monitoring.start_daily_changes
    )
    result_df = warehouse.read(monitoring.DAILY_CHANGES)
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_DAILY_CHANGES)
    assert not list(tmp_path.glob("warehouse/checkpoints/*/state"))


def test_responses_are_deduplicated_across_batches(
    spark, warehouse, awkward_dir, tmp_path
):
    log_df = read_input(spark, awkward_dir, "search_log")
    batch_filters = (
        "response_id >= 6",
        "response_id < 9",
        "false",
        "day(answered_at) = 2",
    )
    replay_with_crash(
        warehouse,
        tmp_path / "feed",
        map(log_df.where, batch_filters),
        monitoring.start_search_outcomes,
    )
    result_df = warehouse.read(monitoring.SEARCH_OUTCOMES)
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_SEARCH_OUTCOMES)


def test_staged_files_load_exactly_once_regardless_of_age(spark, warehouse, tmp_path):
    stage = write_stage(tmp_path / "stage", {"1/1~books.csv": example.INITIAL_CSV})
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        loading.start_stage_ingestion(
            CrashingWarehouse(spark, warehouse.location), stage
        ).awaitTermination()

    reopened_warehouse = Warehouse(spark, warehouse.location)
    query = loading.start_stage_ingestion(
        reopened_warehouse, stage, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        upload_dir = write_stage(
            tmp_path / "upload", {"2~books.csv": example.INCREMENTAL_CSV}
        )
        os.utime(f"{upload_dir}/2~books.csv", (86_400, 86_400))
        os.rename(upload_dir, f"{stage}/2")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        reopened_warehouse.read(RAW_BOOKS).groupBy("file_id").count(), [(1, 6), (2, 5)]
    )


def test_stream_ingests_each_file_once_after_reset_or_batch_load(warehouse, tmp_path):
    initial_stage = write_stage(tmp_path / "first", {"books.csv": "h\n1,1,,,,,,,"})
    files = {"a b.csv": '\n1,60001,,,,,,,"x\r"\r\n', "100%.csv": "h\n1,60002,,,,,,,"}
    live_stage = write_stage(tmp_path / "live stage", files)
    other_stage = write_stage(tmp_path / "other", {"a b.csv": "h\n1,60003,,,,,,,"})
    for batch_loaded_file in (None, "a b.csv", "100%.csv"):
        load_stage(warehouse, initial_stage)
        if batch_loaded_file:
            append_stage(warehouse, live_stage, "batch", batch_loaded_file)
        for stage in (live_stage, other_stage):
            loading.start_stage_ingestion(warehouse, stage).awaitTermination()
        assert append_stage(warehouse, live_stage, "late", None) is None
        expected = [(1, None), (60001, "x\r"), (60002, None), (60003, None)]
        assert_same_rows(
            warehouse.read(RAW_BOOKS).select("book_id", "description"), expected
        )


def test_plain_files_arriving_together_are_applied_in_modification_time_order(
    warehouse, tmp_path
):
    full_load(warehouse, write_stage(tmp_path / "first", {"books.csv": "h"}))
    files = {"b.csv": "h\n1,60001,Al,,T,,2,,", "a.csv": "h\n1,60001,Al,,T,,4,,"}
    stage = write_stage(tmp_path / "live", files)
    os.utime(f"{stage}/b.csv", (86_400, 86_400))
    loading.start_stage_ingestion(warehouse, stage, to_gold=True).awaitTermination()
    assert_same_rows(
        get_gold_overview(warehouse).select("label", "avg_rating"), [("Al", 2.0)]
    )
