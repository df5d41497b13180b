"""Queries that replay an input table through a streaming job and return its output table.

The input is split into two batches by arrival order. The stream stops after the first batch and
restarts from its checkpoint for the second.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from shelfhouse.jobs.gold import get_gold_overview
from shelfhouse.model import AUTHOR_PERFORMANCE, DIM_AUTHOR, RAW_BOOKS
from shelfhouse.queries import common
from shelfhouse.sources.inputs import read_input
from shelfhouse.sources.scans import repartition_if_small
from shelfhouse.sources.scratch import create_scratch_folder
from shelfhouse.sources.stage import create_stage, write_uploads
from shelfhouse.sources.warehouse import Warehouse
from shelfhouse.streaming import loading, monitoring
from shelfhouse.streaming.feeds import publish, read_feed


def _split_into_batches(df: DataFrame, arrival_col: str) -> list[DataFrame]:
    (median,) = df.agg(percentile_approx(arrival_col, 0.5)).first()
    in_first_batch = col(arrival_col) <= lit(median)
    return [df.filter(in_first_batch), df.filter(~in_first_batch)]


def _replay_as_stream(
    df: DataFrame, arrival_col: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    feed_dir = create_scratch_folder(df.sparkSession)
    for batch in _split_into_batches(df, arrival_col):
        publish(repartition_if_small(batch), feed_dir)
        start_query(read_feed(df.sparkSession, feed_dir, df.schema)).awaitTermination()


def _replay_uploads(
    warehouse: Warehouse, data_dir: str, arrival_col: str, to_gold: bool
) -> None:
    spark = warehouse.spark
    root = create_scratch_folder(warehouse.spark)
    stage = create_stage(spark, root, common.INCREMENT_STAGE)
    uploads = read_input(spark, data_dir, "stage_files")
    for batch in _split_into_batches(
        uploads.filter(col("stage_name") == common.INCREMENT_STAGE), arrival_col
    ):
        write_uploads(batch, root)
        loading.start_stage_ingestion(
            warehouse, stage, to_gold=to_gold
        ).awaitTermination()


def stream_stage_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental stage into Bronze, appending each file exactly once."""
    warehouse = Warehouse.temporary(spark)
    _replay_uploads(warehouse, data_dir, "uploaded_at", to_gold=False)
    return warehouse.read(RAW_BOOKS).select("file_id", *RAW_BOOKS.schema.names)


def incremental_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental stage to Gold in file id order and return the Gold overview."""
    warehouse = common.create_full_warehouse(spark, data_dir)
    _replay_uploads(warehouse, data_dir, "file_id", to_gold=True)
    return get_gold_overview(warehouse)


def stream_deliveries_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each delivery through Bronze, Silver and Gold and return the author metrics."""
    warehouse = common.create_full_warehouse(spark, data_dir)
    _replay_as_stream(
        common.incoming_books(spark, data_dir),
        "delivery_no",
        lambda deliveries: loading.start_deliveries_to_gold(warehouse, deliveries),
    )
    return warehouse.read(AUTHOR_PERFORMANCE).drop("author_key")


def stream_enrich_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record on arrival with a sentiment score and a summary."""
    warehouse = Warehouse.temporary(spark)
    enricher = common.create_enricher(spark, data_dir)
    _replay_as_stream(
        common.incoming_books(spark, data_dir),
        "delivery_no",
        lambda deliveries: loading.start_arrival_enrichment(
            warehouse, deliveries, enricher
        ),
    )
    enriched = warehouse.read(loading.ENRICHED_ARRIVALS)
    return enriched.select(
        "delivery_no", "row_index", "book_id", "ai_sentiment", "ai_summary"
    )


def stream_new_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author absent from the initial load, with their first delivery number."""
    warehouse = common.create_silver_warehouse(spark, data_dir, [DIM_AUTHOR])
    known_authors = warehouse.read(DIM_AUTHOR)
    _replay_as_stream(
        common.incoming_books(spark, data_dir),
        "delivery_no",
        lambda deliveries: monitoring.start_new_author_detection(
            warehouse, deliveries, known_authors
        ),
    )
    return warehouse.read(monitoring.NEW_AUTHORS)


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts and mean ratings of catalogue changes per day and language."""
    warehouse = Warehouse.temporary(spark)
    _replay_as_stream(
        common.incoming_books(spark, data_dir),
        "delivery_no",
        lambda deliveries: monitoring.start_daily_changes(warehouse, deliveries),
    )
    return warehouse.read(monitoring.DAILY_CHANGES)


def stream_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total, empty and failed response counts and books returned per saved search."""
    warehouse = Warehouse.temporary(spark)
    _replay_as_stream(
        read_input(spark, data_dir, "search_log"),
        "answered_at",
        lambda search_log: monitoring.start_search_outcomes(warehouse, search_log),
    )
    return warehouse.read(monitoring.SEARCH_OUTCOMES)
