"""Parquet file feeds and a ``foreachBatch`` sink for exactly-once streaming writes."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfhouse.sources import folders
from shelfhouse.sources.warehouse import Warehouse


def publish(df: DataFrame, feed_path: str) -> None:
    """Atomically publish ``df`` to a feed folder, so a stream sees all of its rows or none.

    The data is written to a hidden folder that Spark ignores, then renamed into place.
    """
    name = uuid.uuid4().hex
    df.write.parquet(f"{feed_path}/_{name}")
    folders.rename(df.sparkSession, f"{feed_path}/_{name}", f"{feed_path}/{name}")


def read_feed(spark: SparkSession, feed_path: str, schema: StructType) -> DataFrame:
    """Read all data published to a feed folder as a stream."""
    reader = spark.readStream.schema(schema)
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
        feed_path
    )


def start_batch_loader(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    load_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``load_batch(batch_df, load_id)`` for each micro-batch, checkpointing in the warehouse.

    On restart, Spark replays the uncommitted batch with the same rows and the same ``load_id``, so
    ``append_once`` neither loses nor duplicates rows. The stream polls for new input every
    ``trigger_interval``, such as '1 minute'. If unset, it processes all available input and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_checkpoint(stream_name))
        .foreachBatch(
            lambda batch_df, batch_id: load_batch(batch_df, f"{stream_name}-{batch_id}")
        )
        .trigger(**trigger)
        .start()
    )
