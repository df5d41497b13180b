"""Streaming ingestion of staged files and deliveries into the warehouse."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from shelfhouse.jobs.bronze import read_valid_records, filter_unloaded_files
from shelfhouse.jobs.loads import promote_load
from shelfhouse.model import (
    BOOK_RECORD_SCHEMA,
    ENRICHMENT_SCHEMA,
    GOLD,
    INT,
    LONG,
    RAW_BOOKS,
    TEXT,
    TIME,
    columns,
)
from shelfhouse.plans.enrichment import Enricher
from shelfhouse.sources import folders
from shelfhouse.sources.stage import watch_files
from shelfhouse.sources.warehouse import Table, Warehouse
from shelfhouse.streaming.feeds import start_batch_loader

_FILE_ORDER = columns(file_id=LONG, modified_at=TIME, path=TEXT)

ENRICHED_ARRIVALS = Table(
    "bronze",
    "enriched_arrivals",
    columns(BOOK_RECORD_SCHEMA, ENRICHMENT_SCHEMA, delivery_no=INT),
)


def start_stage_ingestion(
    warehouse: Warehouse,
    stage_path: str,
    every: str | None = None,
    to_gold: bool = False,
    reclaim: bool = False,
) -> StreamingQuery:
    """Append the valid records of each file that lands in a stage to Bronze, with its ``file_id``.

    Files already ingested by a batch load are skipped. Each stage has its own checkpoint, and gets
    a new one when Bronze is reset. With ``to_gold``, each file is then promoted as a separate
    increment, ordered by ``file_id``, or by modification time and path if it has none. With
    ``reclaim``, each batch first vacuums the Gold files this process superseded in earlier batches.
    """
    warehouse.create(RAW_BOOKS)
    warehouse.add_columns(RAW_BOOKS, _FILE_ORDER)

    def load_batch(files: DataFrame, load_id: str) -> None:
        for table in GOLD if reclaim else ():
            warehouse.reclaim(table)
        warehouse.append_once(
            RAW_BOOKS,
            load_id,
            read_valid_records(filter_unloaded_files(warehouse, files)),
        )
        if to_gold:
            promote_load(warehouse, load_id, arrival=struct(*_FILE_ORDER.names))

    stage_path = folders.qualify_path(warehouse.spark, stage_path)
    stream_name = f"stage_{hashlib.sha256(stage_path.encode()).hexdigest()[:12]}"
    stream_name += f"_{warehouse.generation(RAW_BOOKS)}"
    return start_batch_loader(
        watch_files(warehouse.spark, stage_path),
        warehouse,
        stream_name,
        load_batch,
        every,
    )


def start_deliveries_to_gold(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply each delivery as a separate increment to keep Gold up to date.

    Deliveries must be published atomically and in ``delivery_no`` order. Deliveries in the same
    micro-batch are applied in one pass, with the same result as applying them sequentially. After
    Bronze is reset, the stream restarts from the beginning.
    """
    warehouse.add_columns(RAW_BOOKS, columns(delivery_no=INT))

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append_once(RAW_BOOKS, load_id, batch_df)
        promote_load(warehouse, load_id, arrival=col("delivery_no"))

    stream_name = f"deliveries_{warehouse.generation(RAW_BOOKS)}"
    return start_batch_loader(deliveries, warehouse, stream_name, load_batch, every)


def start_arrival_enrichment(
    warehouse: Warehouse,
    deliveries: DataFrame,
    enricher: Enricher,
    every: str | None = None,
) -> StreamingQuery:
    """Store each incoming record with the sentiment score and summary of its description."""
    warehouse.create(ENRICHED_ARRIVALS)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append_once(ENRICHED_ARRIVALS, load_id, enricher(batch_df))

    return start_batch_loader(
        deliveries, warehouse, ENRICHED_ARRIVALS.name, load_batch, every
    )
