"""Maintain a catalogue of the latest record for each book (SCD Type 1).

The Silver star schema is insert-only, so it never reflects a corrected title or rating. This table
stores each book's latest record with its ordering columns for comparison with later deliveries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfhouse.model import BOOK_RECORD_SCHEMA, FLAG, INT, TIME, columns
from shelfhouse.operators.joins import split_by_keys
from shelfhouse.operators.ranking import ascending, descending, first_per_group
from shelfhouse.plans import records
from shelfhouse.sources.warehouse import Table, Warehouse

LATEST_BOOKS = Table(
    "silver",
    "latest_books",
    columns(BOOK_RECORD_SCHEMA, delivery_no=INT, changed_at=TIME, in_first_load=FLAG),
)
VALUE_COLUMNS = BOOK_RECORD_SCHEMA.names[2:]


def precedence() -> list[Column]:
    """Return the sort order for deduplication, latest change first.

    Initial-load records have no timestamp or delivery number, so they sort last.
    """
    return descending("changed_at", "delivery_no", "row_index") + ascending(
        *VALUE_COLUMNS
    )


def _get_latest_records(books_df: DataFrame, in_first_load: bool) -> DataFrame:
    df = records.filter_with_book_id(books_df).withColumn(
        "in_first_load", lit(in_first_load)
    )
    return first_per_group(df.to(LATEST_BOOKS.schema), ["book_id"], precedence())


def build_catalogue(warehouse: Warehouse, books_df: DataFrame) -> None:
    """Create or overwrite the catalogue from the initial load."""
    warehouse.replace(
        LATEST_BOOKS,
        _get_latest_records(
            books_df.select(BOOK_RECORD_SCHEMA.names), in_first_load=True
        ),
    )


def merge_deliveries(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Upsert changes into the catalogue. Merges are idempotent and order-independent.

    Books that cannot match the incoming keys are copied without a shuffle.
    """
    affected_df, unaffected_df = split_by_keys(
        warehouse.read(LATEST_BOOKS), changes_df, "book_id"
    )
    combined_df = affected_df.unionByName(
        _get_latest_records(changes_df, in_first_load=False)
    )
    in_first_load = F.max("in_first_load").over(Window.partitionBy("book_id"))
    merged_df = first_per_group(
        combined_df.withColumn("in_first_load", in_first_load),
        ["book_id"],
        precedence(),
    )
    warehouse.replace(LATEST_BOOKS, unaffected_df.unionByName(merged_df))


def latest_books(warehouse: Warehouse) -> DataFrame:
    """Return the catalogue with each book's merge ``outcome``: kept, updated or inserted."""
    outcome = (
        when(col("delivery_no").isNull(), "kept")
        .when(col("in_first_load"), "updated")
        .otherwise("inserted")
    )
    return warehouse.read(LATEST_BOOKS).select(
        "book_id", *VALUE_COLUMNS, outcome.alias("outcome")
    )
