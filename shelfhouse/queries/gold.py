"""Queries for the Gold tables and business reports built from the initial load.

Queries for a single table or report compute ratings directly from the raw records. This gives the
same results as reading Silver without the cost of writing the Silver tables.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.jobs.gold import get_gold_overview, refresh_gold
from shelfhouse.model import (
    AUTHOR_PERFORMANCE,
    DECADE_SUMMARY,
    LANGUAGE_SUMMARY,
    PUBLICATION_TRENDS,
)
from shelfhouse.operators.ranking import RANK
from shelfhouse.plans import gold, reports, silver
from shelfhouse.queries.common import (
    build_initial_ratings,
    raw_books,
    create_silver_warehouse,
)
from shelfhouse.queries.silver import dim_author, dim_language, dim_publication_year
from shelfhouse.sources.scratch import materialize


def gold_build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four Gold tables from stored Silver tables and return a combined overview."""
    warehouse = create_silver_warehouse(spark, data_dir)
    refresh_gold(warehouse)
    return get_gold_overview(warehouse)


def gold_author_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book count, rating metrics and career span for each author."""
    metrics_df = gold.author_performance(build_initial_ratings(spark, data_dir))
    joined_df = metrics_df.join(materialize(dim_author(spark, data_dir)), "author_name")
    return joined_df.select(AUTHOR_PERFORMANCE.schema.names)


def gold_language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's book count, rating metrics and difference from the overall average."""
    metrics_df = gold.language_summary(build_initial_ratings(spark, data_dir))
    joined_df = metrics_df.join(
        materialize(dim_language(spark, data_dir)), "language_code"
    )
    return joined_df.select(LANGUAGE_SUMMARY.schema.names)


def gold_publication_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book count and rating metrics for each publication year."""
    metrics_df = gold.publication_trends(build_initial_ratings(spark, data_dir))
    joined_df = metrics_df.join(
        materialize(dim_publication_year(spark, data_dir)), "publication_year"
    )
    return joined_df.select(PUBLICATION_TRENDS.schema.names)


def gold_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the yearly metrics to decades, ranked chronologically."""
    trends_df = silver.with_year_labels(
        gold.publication_trends(build_initial_ratings(spark, data_dir))
    )
    return gold.decade_summary(trends_df).select(*DECADE_SUMMARY.schema.names, RANK)


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated authors with at least three books."""
    return reports.top_authors(
        gold.author_performance(build_initial_ratings(spark, data_dir))
    )


def language_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare book counts and ratings across languages, ranked by descending book count."""
    summary_df = gold.language_summary(build_initial_ratings(spark, data_dir))
    return reports.language_comparison(silver.with_language_name(summary_df))


def best_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated decades from the decade summary."""
    return reports.best_decades(gold_decade_summary(spark, data_dir))


def rating_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating for each language."""
    languages_df = silver.languages(raw_books(spark, data_dir))
    return reports.rating_by_language(
        build_initial_ratings(spark, data_dir), languages_df
    )


def highest_rated_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decade with the highest average book rating."""
    return reports.highest_rated_decade(build_initial_ratings(spark, data_dir)).drop(
        RANK
    )


def books_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book count for each author."""
    return reports.books_per_author(build_initial_ratings(spark, data_dir))


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book counts and average ratings by language, by decade, by both and overall."""
    return reports.rating_cube(build_initial_ratings(spark, data_dir))


def top_authors_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's ten highest-rated authors with at least three books in it."""
    return reports.top_authors_per_language(build_initial_ratings(spark, data_dir))


def top_books_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated books per decade, with their authors."""
    return reports.top_books_per_decade(raw_books(spark, data_dir))


def author_career_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's book counts and rating changes by publication year."""
    return reports.author_career_timeline(build_initial_ratings(spark, data_dir))
