"""Queries for sentiment scoring and summarisation of descriptions, and related reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.jobs.bronze import enrich_bronze
from shelfhouse.model import RAW_BOOKS
from shelfhouse.operators.audits import prepend_labels
from shelfhouse.operators.joins import union_all
from shelfhouse.operators.ranking import RANK
from shelfhouse.plans import enrichment
from shelfhouse.queries import common
from shelfhouse.sources.inputs import read_input
from shelfhouse.sources.scans import repartition_if_small

_ID_COLUMNS = ("row_index", "book_id", "title")


def _score_books(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = enrichment.SentimentScorer(read_input(spark, data_dir, "opinion_words"))
    return scorer(repartition_if_small(common.raw_books(spark, data_dir)))


def _create_summariser(spark: SparkSession, data_dir: str) -> enrichment.Summariser:
    return enrichment.Summariser(read_input(spark, data_dir, "stop_words"))


def _select_preview_rows(spark: SparkSession, data_dir: str, count: int) -> DataFrame:
    """Select the preview rows up front to avoid enriching the full dataset."""
    return common.raw_books(spark, data_dir).dropna(subset="description").limit(count)


def sentiment_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each description's sentiment from -1 (negative) to 1 (positive); 0 is neutral."""
    return _score_books(spark, data_dir).select(*_ID_COLUMNS, "ai_sentiment")


def summary_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each description by extracting its two highest-scoring sentences."""
    summariser = _create_summariser(spark, data_dir)
    return summariser(repartition_if_small(common.raw_books(spark, data_dir))).select(
        *_ID_COLUMNS, "ai_summary"
    )


def bronze_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and populate the sentiment and summary columns, then return the stored Bronze table."""
    warehouse = common.create_bronze_warehouse(spark, data_dir)
    enrich_bronze(warehouse, common.create_enricher(spark, data_dir))
    return warehouse.read(RAW_BOOKS)


def append_after_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Bronze coverage after enrichment, after appending raw rows and after a backfill."""
    warehouse = common.create_bronze_warehouse(spark, data_dir)
    enricher = common.create_enricher(spark, data_dir)

    def measure_coverage(phase: str) -> DataFrame:
        return prepend_labels(
            enrichment.coverage(warehouse.read(RAW_BOOKS)), moment=phase
        )

    enrich_bronze(warehouse, enricher)
    enriched_coverage_df = measure_coverage("enriched")
    incoming_df = repartition_if_small(common.incoming_books(spark, data_dir))
    warehouse.append_once(RAW_BOOKS, common.INCREMENT, incoming_df)
    appended_coverage_df = measure_coverage("appended")
    enrich_bronze(warehouse, enricher)
    return union_all(
        [enriched_coverage_df, appended_coverage_df, measure_coverage("backfilled")]
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, rows with a sentiment score and rows with a summary."""
    enricher = common.create_enricher(spark, data_dir)
    enriched_df = enricher(repartition_if_small(common.raw_books(spark, data_dir)))
    return enrichment.coverage(enriched_df).drop("avg_sentiment")


def sentiment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest sentiment scores with their truncated descriptions."""
    top_df = enrichment.sentiment_extremes(
        _score_books(spark, data_dir), count=10, shown_characters=100
    )
    return top_df.select(RANK, "title", "description_preview", "ai_sentiment")


def most_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five books with the most positive descriptions."""
    return enrichment.sentiment_extremes(_score_books(spark, data_dir))


def most_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five books with the most negative descriptions."""
    return enrichment.sentiment_extremes(_score_books(spark, data_dir), positive=False)


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by the average sentiment score of their descriptions."""
    return enrichment.sentiment_by_language(_score_books(spark, data_dir))


def sentiment_rating_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between description sentiment and rating for each decade."""
    return enrichment.sentiment_rating_by_decade(_score_books(spark, data_dir))


def summary_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` summaries with their truncated descriptions."""
    summariser = _create_summariser(spark, data_dir)
    return enrichment.summary_preview(
        summariser(_select_preview_rows(spark, data_dir, count)), count
    )


def enriched_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return up to ``count`` records with both a sentiment score and a summary."""
    enricher = common.create_enricher(spark, data_dir)
    return enrichment.enriched_preview(
        enricher(_select_preview_rows(spark, data_dir, count)), count
    )
