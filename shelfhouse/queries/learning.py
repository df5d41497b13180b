"""Machine learning queries that use the catalogue as training data."""

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.plans.blurbs import with_abstractive_summary
from shelfhouse.plans.learning import learned_sentiment, predicted_ratings
from shelfhouse.queries.common import raw_books
from shelfhouse.sources.inputs import read_input


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score book descriptions with a model trained on reader labels instead of a fixed lexicon."""
    labels_df = read_input(spark, data_dir, "sentiment_labels")
    return learned_sentiment(raw_books(spark, data_dir), labels_df)


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's rating from its authors, year, language and text."""
    return predicted_ratings(raw_books(spark, data_dir))


def abstractive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a one-sentence abstractive summary of each record's description."""
    summarised_df = with_abstractive_summary(raw_books(spark, data_dir))
    return summarised_df.select("row_index", "book_id", "title", "ai_summary")
