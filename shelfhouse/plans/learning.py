"""Models trained on the catalogue to predict description sentiment and ratings for unrated books.

Every fifth book id is held out. Those books are scored like all others, but their labels are
excluded from training, so they measure how well a model performs on unseen books.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from shelfhouse.functions.names import split_names
from shelfhouse.functions.numbers import exact_mean
from shelfhouse.functions.text import marked_negations, tokens
from shelfhouse.operators.joins import join_dimension, prefilter_by_keys
from shelfhouse.operators.regression import (
    fit_ridge,
    with_features,
    with_pooled_features,
)
from shelfhouse.plans import records
from shelfhouse.sources.scans import estimate_num_partitions
from shelfhouse.sources.scratch import materialize

_SENTIMENT_PENALTY = 2.0
_RATING_PENALTY = 8.0


def _is_holdout() -> Column:
    return (col("book_id") % 5 == 0).alias("held_out")


def _finalize_prediction(prediction: Column, low: float, high: float) -> Column:
    """Clamp a prediction to ``[low, high]``, defaulting to the midpoint if it is null.

    Rounding hides floating-point differences caused by the summation order in training.
    """
    prediction = coalesce(prediction, lit((low + high) / 2))
    return F.round(least(greatest(prediction, lit(low)), lit(high)), 4)


def _first_descriptions(books: DataFrame) -> DataFrame:
    with_description = books.dropna(subset=["book_id", "description"])
    return with_description.groupBy("book_id").agg(F.min("description").alias("text"))


def learned_sentiment(books: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict ``ai_sentiment`` for books with a description, from reader labels of -1, 0 or 1.

    The model is linear in the words of the book's first description, with negated words as separate
    features. A book's labels are averaged into one training row, weighted by their count.
    """
    terms = marked_negations(col("text"))
    book_labels = (
        labels.filter(col("sentiment").isin(-1, 0, 1) & ~_is_holdout())
        .groupBy("book_id")
        .agg(avg("sentiment").alias("label"), count("*").alias("weight"))
    )
    labelled = _first_descriptions(prefilter_by_keys(books, book_labels, "book_id"))
    training = with_features(labelled.join(book_labels, "book_id"), terms).drop("text")
    predict = fit_ridge(materialize(training), _SENTIMENT_PENALTY)
    score = _finalize_prediction(col("prediction"), -1.0, 1.0).alias("ai_sentiment")
    scored = predict(with_features(_first_descriptions(books), terms))
    return scored.select("book_id", _is_holdout(), score)


def _build_rating_examples(books: DataFrame) -> DataFrame:
    """Return one row per book, with ``known_rating`` and the ``features`` of all its records."""
    books = records.filter_with_book_id(books)
    metadata_terms = array(
        concat_ws(":", lit("decade:"), records.publication_decade()),
        concat_ws(":", lit("language:"), "language_code"),
    )
    terms = concat(tokens(concat_ws(" ", "title", "description")), metadata_terms)
    features = with_pooled_features(books, "book_id", terms)
    rating = col("average_rating")
    rated = books.filter(rating.between(*records.RATING_SCALE)).groupBy("book_id")
    known_ratings = rated.agg(exact_mean(rating).alias("known_rating"))
    # Co-partition the ratings with the features to avoid shuffling the vectors.
    return features.join(
        known_ratings.repartition(estimate_num_partitions(books), "book_id"),
        "book_id",
        "left",
    )


def _get_author_roles(books: DataFrame) -> DataFrame:
    """Return each book's authors, with ``is_lead`` set if they are listed first on any record."""
    names = posexplode(split_names(col("authors"))).alias("place", "author_name")
    by_book_author = (
        records.filter_with_book_id(books)
        .select("book_id", names)
        .groupBy("book_id", "author_name")
    )
    return by_book_author.agg((F.min("place") == 0).alias("is_lead"))


def _author_effects(author_roles: DataFrame, residuals: DataFrame) -> DataFrame:
    """Return, per book, the mean ``effect`` of its lead authors plus that of its other authors.

    An author's mean residual is shrunk towards zero based on the intraclass correlation between
    books by the same author. This is estimated separately for lead and other authors, so the weight
    of each role is learned from the data.
    """
    author_roles = author_roles.select(
        "book_id", struct("author_name", "is_lead").alias("credit")
    )
    residual = col("error")
    book_count = col("books")
    residual_sum = col("total")
    by_author_role = join_dimension(author_roles, residuals, "book_id").groupBy(
        "credit"
    )
    sums = by_author_role.agg(count("*"), F.sum(residual), F.sum(residual**2))
    author_stats = materialize(sums.toDF("credit", "books", "total", "squares"))

    covariance = try_divide(
        F.sum((residual_sum**2 - col("squares")) / book_count), F.sum(book_count - 1)
    )
    correlation = try_divide(covariance, F.sum("squares") / F.sum(book_count))
    correlation = F.round(least(greatest(correlation, lit(0.0)), lit(1.0)), 6)
    icc_by_role = dict(
        author_stats.groupBy("credit.is_lead").agg(correlation).collect()
    )
    icc = when(col("credit.is_lead"), icc_by_role.get(True)).otherwise(
        icc_by_role.get(False)
    )
    effects = author_stats.select(
        "credit", (icc * residual_sum / (1 + icc * (book_count - 1))).alias("effect")
    )

    by_book_role = join_dimension(author_roles, effects, "credit").groupBy(
        "book_id", "credit.is_lead"
    )
    role_means = by_book_role.agg(avg("effect").alias("effect"))
    return role_means.groupBy("book_id").agg(F.sum("effect").alias("effect"))


def predicted_ratings(books: DataFrame) -> DataFrame:
    """Return each book's ``known_rating``, if it has one, and its ``predicted_rating``.

    A linear model uses the words, decades and languages of all the book's records. Its residuals on
    an author's books give that author's effect, and every co-author's effect contributes. Effects
    are kept in a table rather than in the model, because the author count grows with the catalogue.
    """
    examples = materialize(_build_rating_examples(books))
    training = examples.filter(col("known_rating").isNotNull() & ~_is_holdout())
    training = training.withColumns({"label": col("known_rating"), "weight": lit(1.0)})
    predict = fit_ridge(training, _RATING_PENALTY)

    residuals = materialize(
        predict(training).selectExpr("book_id", "label - prediction AS error")
    )
    effects = _author_effects(materialize(_get_author_roles(books)), residuals)
    rating = col("prediction") + coalesce("effect", lit(0.0))
    rating = _finalize_prediction(rating, *records.RATING_SCALE).alias(
        "predicted_rating"
    )
    scored = predict(examples).join(effects, "book_id", "left")
    return scored.select("book_id", "known_rating", _is_holdout(), rating)
