"""Build the star schema rows: four dimensions, the book-author bridge and the rating facts.

Rows are returned without their own surrogate key, which is assigned on write.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfhouse.functions.languages import ALL_LANGUAGES, MAIN_LANGUAGES, language_name
from shelfhouse.functions.years import (
    ALL_CENTURIES,
    MODERN_CENTURIES,
    century_label,
    decade_label,
)
from shelfhouse.operators.joins import join_dimension, join_salted, get_salt_counts
from shelfhouse.plans import records


class Labels(NamedTuple):
    """Language and century labels, assigned on insert into Silver and never updated."""

    languages: Mapping[str, str]
    centuries: Sequence[tuple[int, str]]


FULL_LABELS = Labels(ALL_LANGUAGES, ALL_CENTURIES)
SHORT_LABELS = Labels(MAIN_LANGUAGES, MODERN_CENTURIES)


def with_language_name(df: DataFrame, labels: Labels = FULL_LABELS) -> DataFrame:
    """Add the ``language_name`` of each row's ``language_code``."""
    return df.withColumn(
        "language_name", language_name(col("language_code"), labels.languages)
    )


def with_year_labels(df: DataFrame, labels: Labels = FULL_LABELS) -> DataFrame:
    """Add the ``decade`` and ``century`` of each row's ``publication_year``."""
    year = col("publication_year")
    return df.withColumns(
        {"decade": decade_label(year), "century": century_label(year, labels.centuries)}
    )


def languages(books: DataFrame, labels: Labels = FULL_LABELS) -> DataFrame:
    """Return the distinct language codes with their names."""
    return with_language_name(books.select("language_code").dropna().distinct(), labels)


def build_year_dimension(books: DataFrame, labels: Labels = FULL_LABELS) -> DataFrame:
    """Return the distinct integer publication years with their decade and century."""
    years = books.select(records.publication_year().alias("publication_year"))
    return with_year_labels(years.dropna().distinct(), labels)


def versions(books: DataFrame) -> DataFrame:
    """Return the distinct book versions, including those with a null ``book_id``."""
    return books.select("book_id", *records.VERSION_COLUMNS).distinct()


def authors(books: DataFrame) -> DataFrame:
    """Return the distinct author names."""
    return records.explode_authors(books).distinct()


def unknown(members: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return languages, years or authors not in ``dimension``, joining on their first column."""
    return members.join(dimension, members.columns[0], "left_anti")


def links(books: DataFrame, dim_book: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Build the bridge rows linking every stored version of a book to each of its authors."""
    exploded = records.explode_authors(records.filter_with_book_id(books), "book_id")
    pairs = join_dimension(exploded, dim_author, "author_name").select(
        "book_id", "author_key"
    )
    bridge = join_salted(
        pairs.distinct(), dim_book, "book_id", get_salt_counts(exploded, "book_id")
    )
    return bridge.select("book_key", "author_key")


def facts(
    books: DataFrame, dim_book: DataFrame, dim_language: DataFrame, dim_year: DataFrame
) -> DataFrame:
    """Build one fact per record and stored version of its book. Language and year may be null."""
    year = records.publication_year().alias("publication_year")
    df = records.filter_with_book_id(books).select(
        "book_id", "language_code", year, "average_rating"
    )
    df = join_dimension(df, dim_book.select("book_key", "book_id"), "book_id")
    df = join_dimension(df, dim_language, "language_code", "left")
    df = join_dimension(df, dim_year, "publication_year", "left")
    return df.select("book_key", "language_key", "year_key", "average_rating")


def with_language_and_year(
    facts: DataFrame, dim_language: DataFrame, dim_year: DataFrame
) -> DataFrame:
    """Left join the facts to their dimensions on ``language_key`` and ``year_key``."""
    facts = join_dimension(facts, dim_language, "language_key", "left")
    return join_dimension(facts, dim_year, "year_key", "left")
