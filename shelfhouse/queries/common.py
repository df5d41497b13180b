"""Shared query setup: reading inputs, staging files and loading a warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfhouse.jobs.loads import rebuild
from shelfhouse.jobs.silver import build_silver, extend_silver
from shelfhouse.model import BOOK_RECORD_SCHEMA, RAW_BOOKS, SILVER
from shelfhouse.plans.enrichment import Enricher
from shelfhouse.plans.ratings import Ratings
from shelfhouse.sources.inputs import read_input
from shelfhouse.sources.scans import repartition_if_small
from shelfhouse.sources.scratch import create_scratch_folder
from shelfhouse.sources.stage import create_stage, write_uploads
from shelfhouse.sources.warehouse import Table, Warehouse

FIRST_STAGE = "books_stage"
INCREMENT_STAGE = "books_incremental_stage"

# Load ID used when all of incoming_books is applied as a single incremental load.
INCREMENT = "increment"


def raw_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the book records for the initial load."""
    return read_input(spark, data_dir, "raw_books")


def incoming_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the book records from all incremental deliveries."""
    return read_input(spark, data_dir, "incoming_books")


def read_deliveries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return one DataFrame per delivery, keyed by load ID and ordered by delivery number."""
    books_df = incoming_books(spark, data_dir)
    delivery_col = col("delivery_no")
    delivery_numbers = (
        books_df.select(delivery_col).distinct().orderBy(delivery_col).collect()
    )
    return {
        f"delivery_{n}": books_df.filter(delivery_col.eqNullSafe(n))
        for (n,) in delivery_numbers
    }


def read_all_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the initial load and all deliveries, using the Bronze columns."""
    incoming_df = incoming_books(spark, data_dir).select(BOOK_RECORD_SCHEMA.names)
    return raw_books(spark, data_dir).unionByName(incoming_df)


def build_initial_ratings(spark: SparkSession, data_dir: str) -> Ratings:
    """Build ratings directly from the raw records of the initial load."""
    return Ratings.from_records(raw_books(spark, data_dir))


def create_enricher(spark: SparkSession, data_dir: str) -> Enricher:
    """Create an enricher from the catalogue's sentiment lexicon and stop words."""
    lexicon_df = read_input(spark, data_dir, "opinion_words")
    return Enricher(lexicon_df, read_input(spark, data_dir, "stop_words"))


def land_stages(spark: SparkSession, data_dir: str, *stage_names: str) -> list[str]:
    """Write the uploads for the given stages to files and return the stage directories."""
    root_dir = create_scratch_folder(spark)
    uploads_df = read_input(spark, data_dir, "stage_files")
    write_uploads(uploads_df.filter(col("stage_name").isin(*stage_names)), root_dir)
    return [create_stage(spark, root_dir, name) for name in stage_names]


def create_bronze_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with the initial load in Bronze."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(RAW_BOOKS, repartition_if_small(raw_books(spark, data_dir)))
    return warehouse


def create_full_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with Bronze, Silver and Gold built from the initial load."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    rebuild(warehouse)
    return warehouse


def create_silver_warehouse(
    spark: SparkSession, data_dir: str, tables: Collection[Table] = SILVER
) -> Warehouse:
    """Create a temporary warehouse with the Silver ``tables`` built from the initial load."""
    warehouse = Warehouse.temporary(spark)
    build_silver(warehouse, raw_books(spark, data_dir), tables)
    return warehouse


def create_incremental_silver_warehouse(
    spark: SparkSession, data_dir: str, tables: Collection[Table] = SILVER
) -> Warehouse:
    """Run ``create_silver_warehouse``, then apply all deliveries as one incremental load."""
    warehouse = create_silver_warehouse(spark, data_dir, tables)
    extend_silver(warehouse, incoming_books(spark, data_dir), INCREMENT, tables)
    return warehouse
