"""Data profiling queries: previews, column profiles, conflicts and approximate statistics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.jobs.audits import previews
from shelfhouse.jobs.silver import build_silver
from shelfhouse.model import BOOK_RECORD_SCHEMA, RAW_BOOKS
from shelfhouse.operators.audits import prepend_labels, profile_columns
from shelfhouse.operators.joins import union_all
from shelfhouse.plans import estimates, load_checks
from shelfhouse.queries.common import raw_books, create_bronze_warehouse
from shelfhouse.sources.inputs import read_input


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample rows from Bronze and each Silver table after the initial load."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    build_silver(warehouse, warehouse.read(RAW_BOOKS))
    return previews(warehouse)


def _check_both_loads(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def run_check(table_name: str) -> DataFrame:
        books_df = read_input(spark, data_dir, table_name).select(
            BOOK_RECORD_SCHEMA.names
        )
        return prepend_labels(check(books_df), table_name=table_name)

    return union_all(map(run_check, ("raw_books", "incoming_books")))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column in the initial load and the deliveries to help detect a bad load."""
    return _check_both_loads(spark, data_dir, profile_columns)


def bronze_doubtful_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correctly typed values that fail quality checks in the initial load and deliveries."""
    return _check_both_loads(spark, data_dir, load_checks.doubtful_values)


def conflicting_book_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate book IDs in Bronze and the resulting fan-out in the fact table."""
    return load_checks.conflicting_versions(raw_books(spark, data_dir))


def approx_distinct_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of books and authors for each language."""
    return estimates.distinct_by_language(raw_books(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and spread of ratings per decade using approximate quantiles."""
    return estimates.rating_quantiles(raw_books(spark, data_dir))


def approx_prolific_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which authors account for at least 0.1% of all author mentions."""
    return estimates.prolific_authors(raw_books(spark, data_dir))
