"""Sentiment scores and summaries of book descriptions, and the reports on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, left, lit, map_keys, signum, when

from shelfhouse.functions.numbers import (
    correlation,
    exact_mean,
    round_half_away_from_zero,
)
from shelfhouse.functions.text import sentiment, summary
from shelfhouse.operators.ranking import RANK, ascending, descending, with_rank, top_n
from shelfhouse.operators.word_tables import MAX_INLINE_WORDS, OWN_WORDS, WordLookup
from shelfhouse.plans import records

_PENDING_TEXT = "_open_text"


class _ColumnEnricher:
    """Fills the missing values of one column with values derived from the description."""

    def __init__(self, column: str, words: WordLookup, value: Column):
        self._column = column
        self._words = words
        self._value = value

    def __call__(self, books: DataFrame) -> DataFrame:
        existing = col(self._column) if self._column in books.columns else lit(None)
        books = books.withColumn(
            _PENDING_TEXT, when(existing.isNull(), col("description"))
        )
        books = self._words.attach(books, col(_PENDING_TEXT))
        filled = books.withColumn(self._column, coalesce(existing, self._value))
        return filled.drop(_PENDING_TEXT, OWN_WORDS)


class SentimentScorer(_ColumnEnricher):
    """Fills ``ai_sentiment`` from a lexicon of ``word`` and signed ``polarity``."""

    def __init__(self, opinion_words: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        signs = opinion_words.filter("polarity != 0").withColumn(
            "value", signum("polarity")
        )
        words = WordLookup(signs, inline_limit)
        super().__init__(
            "ai_sentiment", words, sentiment(col(_PENDING_TEXT), words.value_of)
        )


class Summariser(_ColumnEnricher):
    """Fills ``ai_summary`` with an extractive summary, given a table of stop words."""

    def __init__(
        self,
        stop_words: DataFrame,
        length: int = 2,
        inline_limit: int = MAX_INLINE_WORDS,
    ):
        words = WordLookup(stop_words.withColumn("value", lit(1)), inline_limit)
        value = summary(col(_PENDING_TEXT), words.inline, map_keys(OWN_WORDS), length)
        super().__init__("ai_summary", words, value)


class Enricher:
    """Fills the sentiment and summary of records with a description. Existing values are kept."""

    def __init__(self, opinion_words: DataFrame, stop_words: DataFrame):
        self._score = SentimentScorer(opinion_words)
        self._summarise = Summariser(stop_words)

    def __call__(self, books: DataFrame) -> DataFrame:
        return self._summarise(self._score(books))


def _truncate(column: str, max_length: int) -> Column:
    return left(column, lit(max_length))


def _avg_sentiment() -> Column:
    return round_half_away_from_zero(avg("ai_sentiment"), 3).alias("avg_sentiment")


def _filter_scored(books: DataFrame) -> DataFrame:
    return books.filter(col("ai_sentiment").isNotNull())


def sentiment_extremes(
    books: DataFrame, count: int = 5, positive: bool = True, shown_characters: int = 150
) -> DataFrame:
    """Return the records with the highest or lowest sentiment, with a description preview."""
    by_score = descending("ai_sentiment") if positive else ascending("ai_sentiment")
    tiebreakers = ["book_id", "title", "description"]
    top_books = top_n(
        _filter_scored(books).select("ai_sentiment", *tiebreakers),
        by_score + ascending(*tiebreakers),
        count,
    )
    preview = _truncate("description", shown_characters).alias("description_preview")
    return top_books.select(RANK, "title", "ai_sentiment", preview)


def sentiment_by_language(books: DataFrame) -> DataFrame:
    """Rank language codes by mean sentiment. Records with a null code form their own group."""
    groups = _filter_scored(books).groupBy("language_code")
    means = groups.agg(F.count("*").alias("book_count"), _avg_sentiment())
    return with_rank(means, descending("avg_sentiment") + ascending("language_code"))


def sentiment_rating_by_decade(books: DataFrame) -> DataFrame:
    """Compute the correlation between sentiment and rating per decade."""
    with_decade = _filter_scored(books).withColumn(
        "decade", records.publication_decade()
    )
    score = col("ai_sentiment")
    rating = col("average_rating")
    return (
        with_decade.filter(col("decade").isNotNull() & rating.isNotNull())
        .groupBy("decade")
        .agg(
            F.count("*").alias("book_count"),
            _avg_sentiment(),
            round_half_away_from_zero(exact_mean(rating), 2).alias("avg_rating"),
            round_half_away_from_zero(correlation(score, rating), 3).alias(
                "correlation"
            ),
        )
    )


def summary_preview(books: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` summaries with their truncated descriptions."""
    sample = books.filter(col("ai_summary").isNotNull()).limit(count)
    original = _truncate("description", 150).alias("original_description")
    return sample.select("title", original, "ai_summary")


def enriched_preview(books: DataFrame, count: int = 5) -> DataFrame:
    """Return up to ``count`` records that have both a sentiment score and a summary."""
    sample = _filter_scored(books).filter(col("ai_summary").isNotNull()).limit(count)
    return sample.select(
        "book_id",
        "title",
        _truncate("description", 100).alias("description_preview"),
        "ai_sentiment",
        _truncate("ai_summary", 200).alias("summary_preview"),
    )


def coverage(books: DataFrame) -> DataFrame:
    """Return one row with the total, scored and summarised record counts and the mean sentiment."""
    return books.agg(
        F.count("*").alias("total_rows"),
        F.count("ai_sentiment").alias("rows_with_sentiment"),
        F.count("ai_summary").alias("rows_with_summary"),
        _avg_sentiment(),
    )
