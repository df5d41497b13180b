"""Metrics for the four Gold tables. Joining them with a dimension adds its key and labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, try_subtract

from shelfhouse.functions.numbers import (
    FIXED_POINT_SCALE,
    exact_mean,
    round_half_away_from_zero,
)
from shelfhouse.operators.ranking import ascending, with_rank
from shelfhouse.plans.ratings import Ratings, avg_rating, mean_rating, rating_stddev


def _common_metrics() -> list[Column]:
    return [
        col("total_books"),
        avg_rating(),
        F.round("lowest_rating", 2).alias("min_rating"),
        F.round("highest_rating", 2).alias("max_rating"),
    ]


def author_performance(ratings: Ratings) -> DataFrame:
    """Return the book version count, rating metrics and career span per author with facts."""
    first_year = "first_publication_year"
    last_year = "last_publication_year"
    return ratings.author_totals().select(
        ratings.author,
        *_common_metrics(),
        round_half_away_from_zero(expr("highest_rating - lowest_rating"), 2).alias(
            "rating_range"
        ),
        first_year,
        last_year,
        try_subtract(last_year, first_year).alias("career_span_years"),
    )


def language_summary(ratings: Ratings) -> DataFrame:
    """Return version counts, ratings and the difference from the overall mean per language with facts.

    The overall mean includes facts without a language. It is computed from the per-language totals,
    which avoids a second pass over the facts.
    """
    global_window = Window.partitionBy()
    overall_mean = try_divide(
        F.sum("rating_sum").over(global_window),
        F.sum("rating_count").over(global_window),
    )
    rating_diff = round_half_away_from_zero(
        mean_rating() - overall_mean / FIXED_POINT_SCALE, 2
    )
    summary = ratings.totals("language_code").select(
        "language_code",
        *_common_metrics(),
        rating_stddev(),
        rating_diff.alias("rating_vs_overall_avg"),
    )
    return summary.filter(col("language_code").isNotNull())


def publication_trends(ratings: Ratings) -> DataFrame:
    """Return the book version count and rating metrics per publication year with facts."""
    yearly_totals = ratings.totals("publication_year").filter(
        col("publication_year").isNotNull()
    )
    return yearly_totals.select("publication_year", *_common_metrics(), rating_stddev())


def decade_summary(trends: DataFrame) -> DataFrame:
    """Roll up yearly metrics by their decade and century labels, ranked chronologically.

    A decade's rating is the unweighted mean of its rounded yearly means, so every year counts
    equally regardless of its book count.
    """
    decades = trends.groupBy("decade", "century").agg(
        F.sum("total_books").alias("total_books"),
        round_half_away_from_zero(exact_mean(col("avg_rating")), 2).alias("avg_rating"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
        F.min("publication_year").alias("earliest_year"),
    )
    return with_rank(decades, ascending("earliest_year")).drop("earliest_year")
