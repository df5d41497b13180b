"""Queries on the co-author graph and author name variants in the initial load."""

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.plans import authors
from shelfhouse.queries.common import raw_books


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-author pairs with the count and mean rating of their shared books."""
    return authors.coauthor_pairs(raw_books(spark, data_dir))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into connected components of the co-author graph."""
    return authors.coauthor_groups(raw_books(spark, data_dir))


def coauthor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's centrality in the co-author graph."""
    return authors.coauthor_influence(raw_books(spark, data_dir))


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors with multiple spellings in the dimension and suggest a canonical name."""
    return authors.name_variants(raw_books(spark, data_dir))
