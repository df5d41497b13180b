"""Queries that build the star schema from the initial load and extend it incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfhouse.jobs.silver import (
    denormalise_facts,
    denormalise_bridge,
    flatten_star_schema,
)
from shelfhouse.model import BRIDGE, DIM_AUTHOR, DIM_BOOK, DIM_LANGUAGE, DIM_YEAR, FACTS
from shelfhouse.operators.joins import union_all
from shelfhouse.operators.keys import with_surrogate_keys
from shelfhouse.plans import silver
from shelfhouse.plans.records import VERSION_COLUMNS
from shelfhouse.queries import common
from shelfhouse.sources.warehouse import Table, Warehouse

_LINK_COLUMNS = [*BRIDGE.schema.names, "book_id", *VERSION_COLUMNS, "author_name"]
_FACT_COLUMNS = [
    "fact_key",
    "book_key",
    "language_key",
    "year_key",
    "book_id",
    "title",
    "language_code",
    "publication_year",
    "average_rating",
]


def _with_is_new(warehouse: Warehouse, table: Table) -> DataFrame:
    return union_all(
        warehouse.read(table, [load_id]).withColumn(
            "is_new", lit(load_id == common.INCREMENT)
        )
        for load_id in warehouse.loads(table)
    )


def _build_incremental_dimension(
    spark: SparkSession, data_dir: str, dimension: Table
) -> DataFrame:
    return _with_is_new(
        common.create_incremental_silver_warehouse(spark, data_dir, [dimension]),
        dimension,
    )


def dim_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language dimension: one row per code, with a surrogate key and display name."""
    return with_surrogate_keys(
        silver.languages(common.raw_books(spark, data_dir)), "language_key"
    )


def dim_publication_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year dimension: each integer year with a surrogate key, decade and century."""
    return with_surrogate_keys(
        silver.build_year_dimension(common.raw_books(spark, data_dir)), "year_key"
    )


def dim_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the book dimension: one row per book version, with a surrogate key."""
    return with_surrogate_keys(
        silver.versions(common.raw_books(spark, data_dir)), "book_key"
    )


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author dimension: one row per name in the author lists, with a surrogate key."""
    return with_surrogate_keys(
        silver.authors(common.raw_books(spark, data_dir)), "author_key"
    )


def bridge_book_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between book versions and authors, joined to its dimensions."""
    warehouse = common.create_silver_warehouse(spark, data_dir, [BRIDGE])
    return denormalise_bridge(warehouse, warehouse.read(BRIDGE)).select(_LINK_COLUMNS)


def fact_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings fact table, joined to its dimensions."""
    warehouse = common.create_silver_warehouse(spark, data_dir, [FACTS])
    return denormalise_facts(warehouse, warehouse.read(FACTS)).select(_FACT_COLUMNS)


def silver_build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six Silver tables and join them on their surrogate keys."""
    return flatten_star_schema(common.create_silver_warehouse(spark, data_dir)).select(
        "book_id",
        "title",
        "author_name",
        "language_name",
        "publication_year",
        "decade",
        "century",
        "average_rating",
    )


def incremental_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the language dimension. New codes get a name only for major languages."""
    return _build_incremental_dimension(spark, data_dir, DIM_LANGUAGE)


def incremental_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the year dimension. New years are assigned to the 20th or 21st century."""
    return _build_incremental_dimension(spark, data_dir, DIM_YEAR)


def incremental_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the book dimension, inserting versions only for new book ids."""
    return _build_incremental_dimension(spark, data_dir, DIM_BOOK)


def incremental_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the author dimension, inserting only new names."""
    return _build_incremental_dimension(spark, data_dir, DIM_AUTHOR)


def incremental_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the bridge table, also linking new co-authors to existing books."""
    warehouse = common.create_incremental_silver_warehouse(spark, data_dir, [BRIDGE])
    bridge = denormalise_bridge(warehouse, _with_is_new(warehouse, BRIDGE))
    return bridge.select(*_LINK_COLUMNS, "is_new")


def incremental_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the fact table, inserting rows only for books with no existing facts."""
    warehouse = common.create_incremental_silver_warehouse(spark, data_dir, [FACTS])
    facts = denormalise_facts(warehouse, _with_is_new(warehouse, FACTS))
    return facts.select(*_FACT_COLUMNS, "is_new")
