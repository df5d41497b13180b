"""Data quality and reconciliation checks for initial and incremental loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    rint,
    size,
    struct,
    when,
)

from shelfhouse.functions.languages import language_name
from shelfhouse.functions.names import split_names
from shelfhouse.operators.audits import diff_snapshots
from shelfhouse.operators.joins import prefilter_by_keys
from shelfhouse.operators.ranking import RANK
from shelfhouse.plans import records

PLAUSIBLE_YEARS = (-3000, 2100)

# Values known to be in the deliveries, which must therefore appear in Gold after loading.
EXPECTED_YEARS = (2023, 2024)
EXPECTED_DECADE = "2020s"


def conflicting_versions(books: DataFrame) -> DataFrame:
    """Return book ids with multiple records and the number of fact rows they fan out to."""
    per_book = (
        records.filter_with_book_id(books)
        .groupBy("book_id", records.version_digest().alias("version"), "average_rating")
        .count()
        .groupBy("book_id")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("version").alias("version_count"),
            count_distinct("average_rating").alias("rating_count"),
        )
    )
    duplicates = per_book.filter(col("row_count") > 1)
    return duplicates.withColumn("fact_count", col("row_count") * col("version_count"))


def _quality_checks() -> dict[str, Column]:
    """Return predicates for values that load without error but distort or never reach Gold."""
    year = col("original_publication_year")
    code = col("language_code")
    return {
        "no_book_id": col("book_id").isNull(),
        "no_author": size(split_names(concat_ws("", "authors"))) == 0,
        "fractional_year": year != rint(year),
        "implausible_year": ~year.between(*PLAUSIBLE_YEARS),
        "unnamed_language": language_name(code) == code,
        "rating_off_scale": ~col("average_rating").between(*records.RATING_SCALE),
        "description_without_words": ~col("description").rlike(r"[\p{L}\p{N}]"),
    }


def doubtful_values(books: DataFrame) -> DataFrame:
    """Return total rows, flagged rows and the lowest flagged id per quality check (``doubt``)."""
    check_results = [
        struct(
            lit(name).alias("doubt"),
            count("*").alias("row_count"),
            count_if(condition).alias("doubtful_rows"),
            F.min(when(condition, col("book_id"))).alias("example_book_id"),
        )
        for name, condition in _quality_checks().items()
    ]
    return books.agg(array(*check_results).alias("findings")).select(inline("findings"))


def row_outcomes(
    existing: DataFrame,
    increment: DataFrame,
    first_id: int = records.FIRST_INCREMENT_ID,
) -> DataFrame:
    """Count an increment's rows per delivery and outcome: loaded as facts, or the skip reason."""
    incoming_counts = increment.groupBy("delivery_no", "book_id").count()
    existing_ids = (
        prefilter_by_keys(existing, increment, "book_id").select("book_id").distinct()
    )
    outcome = (
        when(col("book_id").isNull(), "no_id")
        .when(col("book_id") < first_id, "below_threshold")
        .when(col("is_known"), "known_book")
        .otherwise("new_book")
    )
    return (
        incoming_counts.join(
            existing_ids.withColumn("is_known", lit(True)), "book_id", "left"
        )
        .groupBy("delivery_no", outcome.alias("outcome"))
        .agg(F.sum("count").alias("row_count"), count("book_id").alias("book_count"))
    )


def expected_authors(performance: DataFrame, names: DataFrame) -> DataFrame:
    """Return the Gold metrics for each ``author_name``, or nulls if it is missing from Gold."""
    return (
        names.select("author_name")
        .join(performance, "author_name", "left")
        .drop("author_key")
    )


def expected_years(
    trends: DataFrame, years: Sequence[int] = EXPECTED_YEARS
) -> DataFrame:
    """Return the Gold metrics for each year in ``years`` that has at least one fact."""
    return trends.filter(col("publication_year").isin(*years)).drop("year_key")


def expected_decade(decades: DataFrame, decade: str = EXPECTED_DECADE) -> DataFrame:
    """Return the Gold metrics for ``decade`` if it has at least one fact."""
    return decades.filter(col("decade") == decade).drop(RANK)


def distinct_expected_values(books: DataFrame) -> DataFrame:
    """Return the distinct authors, years and decades as (``kind``, ``expected_value``) rows."""
    by_kind = create_map(
        *(lit("author"), split_names(col("authors"))),
        *(lit("year"), array(records.publication_year().cast("string"))),
        *(lit("decade"), array(records.publication_decade())),
    )
    exploded = books.select(explode(by_kind).alias("kind", "values"))
    return (
        exploded.select("kind", explode("values").alias("expected_value"))
        .dropna()
        .distinct()
    )


def trend_drift(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the years whose incrementally maintained metrics differ from a full rebuild."""
    aliases = {"century": "century", "total_books": "books", "avg_rating": "rating"}
    snapshots = {"kept": incremental, "rebuilt": rebuilt}
    return diff_snapshots(snapshots, "publication_year", list(aliases)).select(
        "publication_year",
        *(
            col(snapshot)[column].alias(f"{snapshot}_{alias}")
            for snapshot in snapshots
            for column, alias in aliases.items()
        ),
    )


def author_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the authors added or changed in Gold, with their before and after metrics."""
    aliases = {
        "total_books": "books",
        "avg_rating": "rating",
        "career_span_years": "span",
    }
    snapshots = {"before": before, "after": after}
    return diff_snapshots(snapshots, "author_name", list(aliases)).select(
        "author_name",
        when(col("before").isNull(), "added").otherwise("changed").alias("change_kind"),
        *(
            col(snapshot)[column].alias(f"{alias}_{snapshot}")
            for column, alias in aliases.items()
            for snapshot in snapshots
        ),
    )
