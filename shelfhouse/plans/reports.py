"""Business reports over the Gold tables and the rating facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    get,
    grouping_id,
    lag,
    lit,
    sort_array,
    try_subtract,
    when,
)

from shelfhouse.functions.numbers import round_half_away_from_zero
from shelfhouse.operators.joins import join_dimension
from shelfhouse.operators.ranking import (
    RANK,
    ascending,
    descending,
    with_rank,
    top_n,
    top_n_per_group,
)
from shelfhouse.plans import records
from shelfhouse.plans.ratings import Ratings, avg_rating, rating_totals, sum_columns
from shelfhouse.sources.scratch import materialize

# The grains of the rating cube, ordered by grouping id.
_GRAINS = {
    "language_decade": ("language_code", "decade"),
    "language": ("language_code",),
    "decade": ("decade",),
    "all": (),
}


def top_authors(
    performance: DataFrame, min_books: int = 3, limit: int = 10
) -> DataFrame:
    """Return the top-rated authors with at least ``min_books`` books."""
    eligible = performance.filter(col("total_books") >= min_books)
    selected = eligible.select(
        "author_name", "total_books", "avg_rating", "career_span_years"
    )
    return top_n(selected, descending("avg_rating") + ascending("author_name"), limit)


def language_comparison(summary: DataFrame) -> DataFrame:
    """Rank languages by book count, largest first."""
    order = descending("total_books") + ascending("language_name", "language_code")
    output_cols = [
        "language_name",
        "total_books",
        "avg_rating",
        "rating_vs_overall_avg",
    ]
    return with_rank(summary, order).select(RANK, *output_cols)


def best_decades(decades: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-rated rows of the decade summary."""
    selected = decades.select("decade", "century", "total_books", "avg_rating")
    return top_n(
        selected, descending("avg_rating") + ascending("decade", "century"), limit
    )


def rating_by_language(ratings: Ratings, languages: DataFrame) -> DataFrame:
    """Compute the mean rating per language name, combining codes that share a name."""
    joined = ratings.totals("language_code").join(languages, "language_code")
    totals = joined.groupBy("language_name").agg(
        *sum_columns("rating_sum", "rating_count")
    )
    return totals.select("language_name", avg_rating())


def highest_rated_decade(ratings: Ratings) -> DataFrame:
    """Return the decade whose facts have the highest mean rating.

    This can differ from the top row of ``best_decades``, which averages over years, not facts.
    """
    decades = ratings.totals("decade").select("decade", avg_rating()).dropna()
    return top_n(decades, descending("avg_rating") + ascending("decade"), 1)


def books_per_author(ratings: Ratings) -> DataFrame:
    """Count book versions per author."""
    return ratings.author_totals().select(ratings.author, "total_books")


def rating_cube(ratings: Ratings) -> DataFrame:
    """Compute fact count, version count and mean rating by language, decade, both and overall.

    A version can have facts in several cells, so version counts are not additive across grains.
    To avoid double counting, each grain counts a book in only one of the cells it rolls up.
    """
    dimensions = ["language_code", "decade"]

    def dedupe_book_count(grain: tuple[str, ...]) -> Column:
        row_number = F.row_number().over(
            Window.partitionBy("book", *grain).orderBy(*dimensions)
        )
        return when(row_number == 1, col("total_books"))

    book_counts = {
        f"books_by_{name}": dedupe_book_count(grain) for name, grain in _GRAINS.items()
    }
    cube = (
        ratings.per_book(*dimensions)
        .repartition("book")
        .withColumns(book_counts)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grain_no"),
            *sum_columns("fact_count", "rating_sum", "rating_count", *book_counts),
        )
    )
    grain = get(lit(list(_GRAINS)), "grain_no").alias("grain")
    total_books = get(array(*book_counts), "grain_no").alias("total_books")
    return cube.select(grain, *dimensions, "fact_count", total_books, avg_rating())


def top_authors_per_language(
    ratings: Ratings, min_books: int = 3, limit: int = 10
) -> DataFrame:
    """Return each language's top-rated authors with at least ``min_books`` books in it."""
    totals = ratings.author_totals("language_code").filter(
        col("total_books") >= min_books
    )
    authors = totals.select(
        "language_code", ratings.author, "total_books", avg_rating()
    )
    order = descending("avg_rating") + ascending(ratings.author)
    ranked = top_n_per_group(authors, ["language_code"], order, limit)
    return ranked.select(
        "language_code", RANK, ratings.author, "total_books", "avg_rating"
    )


def author_career_timeline(ratings: Ratings) -> DataFrame:
    """Return each author's yearly book count, mean rating and change since their last active year.

    The window runs over one row per author and year, regardless of the author's book count.
    """
    author_window = Window.partitionBy(ratings.author).orderBy("publication_year")
    yearly_totals = ratings.author_totals("publication_year").select("*", avg_rating())
    gap = try_subtract("publication_year", lag("publication_year").over(author_window))
    change = col("avg_rating") - lag("avg_rating").over(author_window)
    return yearly_totals.select(
        ratings.author,
        "publication_year",
        "total_books",
        F.sum("total_books").over(author_window).alias("books_so_far"),
        "avg_rating",
        gap.alias("gap_years"),
        round_half_away_from_zero(change, 2).alias("rating_change"),
    )


def top_books_per_decade(books: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-rated books per decade, with their title and all their authors.

    Ranking uses numeric columns only. Titles and authors are then joined for just the top books.
    """
    rated = books.withColumn("decade", records.publication_decade())
    rated = rated.dropna(subset=["book_id", "decade", "average_rating"])
    keys = ["decade", "book_id"]
    avg_ratings = rated.groupBy(keys).agg(*rating_totals()).select(*keys, avg_rating())
    order = descending("avg_rating") + ascending("book_id")
    top_books = materialize(top_n_per_group(avg_ratings, ["decade"], order, limit))

    with_titles = (
        join_dimension(rated.select(*keys, "title"), top_books, "book_id", "left_semi")
        .groupBy(keys)
        .agg(F.min("title").alias("title"))
        .join(top_books, keys)
    )
    author_lists = join_dimension(
        books.select("book_id", "authors"), top_books, "book_id", "left_semi"
    )
    book_authors = (
        records.explode_authors(author_lists, "book_id")
        .groupBy("book_id")
        .agg(sort_array(collect_set("author_name")).alias("names"))
    )
    author_names = concat_ws(", ", "names").alias("author_names")
    return with_titles.join(book_authors, "book_id", "left").select(
        "decade", RANK, "book_id", "title", author_names, "avg_rating"
    )


def book_ratings(books: DataFrame) -> DataFrame:
    """Compute each book's ``avg_rating`` over all its records."""
    totals = records.filter_with_book_id(books).groupBy("book_id").agg(*rating_totals())
    return totals.select("book_id", avg_rating())
