"""Helpers for extracting versions, years and author names from catalogue records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from shelfhouse.functions.digests import text_digest
from shelfhouse.functions.names import split_names
from shelfhouse.functions.years import decade_label, whole_year

# Records of one book that differ in any of these columns are different versions of it.
VERSION_COLUMNS = ("title", "image_url", "description")

# Lower ids belong to the initial load, so incremental loads leave those records in Bronze.
FIRST_INCREMENT_ID = 50001

# Minimum and maximum valid rating.
RATING_SCALE = (1.0, 5.0)


def version_digest() -> Column:
    """Hash the columns that distinguish versions of the same book."""
    return text_digest(*map(col, VERSION_COLUMNS))


def publication_year() -> Column:
    """Return the record's publication year as an integer."""
    return whole_year(col("original_publication_year"))


def publication_decade() -> Column:
    """Return the label of the record's publication decade."""
    return decade_label(publication_year())


def filter_with_book_id(books: DataFrame) -> DataFrame:
    """Keep records with a non-null ``book_id``. Only these produce facts and author links."""
    return books.filter(col("book_id").isNotNull())


def filter_from_id(books: DataFrame, first_id: int = FIRST_INCREMENT_ID) -> DataFrame:
    """Keep records eligible for an incremental load into Silver: ``book_id >= first_id``."""
    return books.filter(col("book_id") >= first_id)


def explode_authors(books: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per record and ``author_name``, retaining ``keep_cols``."""
    return books.select(
        *keep_cols, explode(split_names(col("authors"))).alias("author_name")
    )


def book_authors(books: DataFrame) -> DataFrame:
    """Return the distinct (``book_id``, ``author_name``) pairs across all records."""
    return explode_authors(filter_with_book_id(books), "book_id").distinct()


def to_digest_records(books: DataFrame) -> DataFrame:
    """Select only the columns Gold needs, replacing the text columns with a ``version`` digest."""
    if "version" in books.columns:
        return books
    keep_cols = (
        "book_id",
        "authors",
        "original_publication_year",
        "language_code",
        "average_rating",
    )
    return books.select(*keep_cols, version_digest().alias("version"))


def multi_version_books(books: DataFrame) -> DataFrame:
    """Count versions for each ``book_id`` that has several. Accepts full or digest records."""
    versions = (
        filter_with_book_id(to_digest_records(books))
        .select("book_id", "version")
        .distinct()
    )
    return (
        versions.groupBy("book_id")
        .count()
        .toDF("book_id", "versions")
        .filter("versions > 1")
    )
