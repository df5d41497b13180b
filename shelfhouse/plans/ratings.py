"""Roll up rating facts into mergeable partial aggregates.

Facts are pre-aggregated per book before being joined to authors or any other table. A book with a
billion records then becomes one row, and a distinct book count becomes a plain sum.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, sqrt, try_divide

from shelfhouse.functions.numbers import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    round_half_away_from_zero,
)
from shelfhouse.functions.years import decade_label
from shelfhouse.operators.joins import join_aggregates
from shelfhouse.plans import records, silver

# Maps each partial aggregate column to the function that merges it across rows.
_MERGE_FUNCTIONS = {
    "total_books": "sum",
    "fact_count": "sum",
    "rating_count": "sum",
    "rating_sum": "sum",
    "rating_squares": "sum",
    "lowest_rating": "min",
    "highest_rating": "max",
    "first_publication_year": "min",
    "last_publication_year": "max",
}


def mean_rating() -> Column:
    """Compute the unrounded mean rating from the totals, or null if there are no ratings."""
    return try_divide("rating_sum", "rating_count") / FIXED_POINT_SCALE


def avg_rating() -> Column:
    """Compute the mean rating from the totals, rounded to two decimals for reporting."""
    return round_half_away_from_zero(mean_rating(), 2).alias("avg_rating")


def rating_stddev() -> Column:
    """Compute the sample standard deviation to two decimals, or null for fewer than two ratings."""
    variance = try_divide(
        expr("greatest(rating_count * rating_squares - rating_sum * rating_sum, 0)"),
        expr("double(rating_count) * (rating_count - 1)"),
    )
    return round_half_away_from_zero(sqrt(variance) / FIXED_POINT_SCALE, 2).alias(
        "rating_stddev"
    )


def rating_totals() -> list[Column]:
    """Return the aggregate expressions over ``average_rating`` that ``mean_rating`` requires."""
    rating = col("average_rating")
    return [
        count(rating).alias("rating_count"),
        F.sum(to_fixed_point(rating)).alias("rating_sum"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def _merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = (
        expr(f"{func}({name}) AS {name}") for name, func in _MERGE_FUNCTIONS.items()
    )
    return totals.groupBy(*keys).agg(*agg_exprs)


@dataclass(frozen=True)
class Ratings:
    """A catalogue's rating facts and its book-to-author mapping.

    ``facts`` has ``book``, ``language_code``, ``publication_year`` and ``average_rating``.
    ``authors`` has ``book`` and one author identifier column. Each ``book`` is a single version,
    unless ``versions`` gives the number of versions that share its facts and authors.
    """

    facts: DataFrame
    authors: DataFrame
    versions: DataFrame | None = None

    @classmethod
    def from_star(
        cls,
        facts: DataFrame,
        bridge: DataFrame,
        dim_language: DataFrame,
        dim_year: DataFrame,
    ) -> "Ratings":
        """Build ratings from the Silver star schema. Authors are identified by ``author_key``."""
        facts = silver.with_language_and_year(facts, dim_language, dim_year)
        book = col("book_key").alias("book")
        return cls(
            facts.select(book, "language_code", "publication_year", "average_rating"),
            bridge.select(book, "author_key"),
        )

    @classmethod
    def from_records(
        cls, books: DataFrame, increment: DataFrame | None = None
    ) -> "Ratings":
        """Derive Silver-equivalent ratings directly from ``books``, without building Silver.

        Silver repeats each record for every version of its book. Here the record stays one row and
        is weighted instead. Authors are identified by ``author_name``.

        ``increment`` holds records to insert afterwards. They add facts for new books only, but
        can add authors to any book.
        """
        book = col("book_id").alias("book")
        year = records.publication_year().alias("publication_year")

        def select_facts(df: DataFrame) -> DataFrame:
            return records.filter_with_book_id(df).select(
                book, "language_code", year, "average_rating"
            )

        def count_versions(df: DataFrame) -> DataFrame:
            return records.multi_version_books(df).select(book, "versions")

        facts = select_facts(books)
        versions = count_versions(books)
        author_lists = books.select("book_id", "authors")
        if increment is not None:
            existing = facts.select("book").distinct()
            facts = facts.union(
                join_aggregates(select_facts(increment), existing, "book", "left_anti")
            )
            versions = versions.union(
                count_versions(increment).join(existing, "book", "left_anti")
            )
            author_lists = author_lists.union(increment.select(author_lists.columns))
        return cls(
            facts,
            records.book_authors(author_lists).select(book, "author_name"),
            versions,
        )

    @property
    def author(self) -> str:
        """The name of the column that identifies an author."""
        return self.authors.columns[1]

    def per_book(self, *keys: str) -> DataFrame:
        """Aggregate by book and any of ``language_code``, ``publication_year`` and ``decade``."""
        facts = self.facts.withColumn("units", to_fixed_point(col("average_rating")))
        if "decade" in keys:
            facts = facts.withColumn("decade", decade_label(col("publication_year")))
        measures = (
            "bigint(1) AS total_books",
            "count(*) AS fact_count",
            "count(units) AS rating_count",
            "sum(units) AS rating_sum",
            "sum(units * units) AS rating_squares",
            "min(average_rating) AS lowest_rating",
            "max(average_rating) AS highest_rating",
            "min(publication_year) AS first_publication_year",
            "max(publication_year) AS last_publication_year",
        )
        totals = facts.groupBy("book", *keys).agg(*map(expr, measures))
        if self.versions is None:
            return totals
        weighted_exprs = (
            f"{name} * coalesce(versions, 1) AS {name}" if func == "sum" else name
            for name, func in _MERGE_FUNCTIONS.items()
        )
        return totals.join(self.versions, "book", "left").selectExpr(
            "book", *keys, *weighted_exprs
        )

    def totals(self, *keys: str) -> DataFrame:
        """Aggregate by ``keys``, keeping groups with null keys."""
        return _merge_totals(self.per_book(*keys), *keys)

    def author_totals(self, *keys: str) -> DataFrame:
        """Aggregate by author and non-null ``keys``. A fact counts in full for each co-author."""
        per_book = self.per_book(*keys)
        for key in keys:
            per_book = per_book.filter(isnotnull(key))
        return _merge_totals(
            join_aggregates(self.authors, per_book, "book"), self.author, *keys
        )
