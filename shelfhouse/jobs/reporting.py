"""Standard reports over the warehouse tables, and the end-to-end pipeline that feeds them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from shelfhouse.jobs.audits import previews, row_counts
from shelfhouse.jobs.bronze import append_stage, enrich_bronze, load_stage
from shelfhouse.jobs.gold import read_ratings
from shelfhouse.jobs.loads import promote_load, rebuild
from shelfhouse.jobs.search_index import build_index, open_index
from shelfhouse.jobs.storage import storage_report
from shelfhouse.model import (
    AUTHOR_PERFORMANCE,
    DECADE_SUMMARY,
    DIM_AUTHOR,
    DIM_LANGUAGE,
    LANGUAGE_SUMMARY,
    PUBLICATION_TRENDS,
    RAW_BOOKS,
)
from shelfhouse.operators.audits import prepend_labels
from shelfhouse.operators.joins import union_all
from shelfhouse.operators.ranking import RANK
from shelfhouse.plans import enrichment, load_checks, reports, search
from shelfhouse.sources.warehouse import Warehouse


def _report_books_per_author(warehouse: Warehouse) -> DataFrame:
    counts = reports.books_per_author(read_ratings(warehouse))
    return warehouse.read(DIM_AUTHOR).join(counts, "author_key").drop("author_key")


def _report_newest_authors(warehouse: Warehouse) -> DataFrame:
    new_authors = warehouse.read(DIM_AUTHOR, warehouse.loads(DIM_AUTHOR)[-1:])
    return load_checks.expected_authors(warehouse.read(AUTHOR_PERFORMANCE), new_authors)


def _report_theme_searches(warehouse: Warehouse) -> DataFrame:
    return open_index(warehouse).search(
        search.create_query_table(warehouse.spark, search.THEME_QUERIES)
    )


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "top_authors": lambda w: reports.top_authors(w.read(AUTHOR_PERFORMANCE)),
    "language_comparison": lambda w: reports.language_comparison(
        w.read(LANGUAGE_SUMMARY)
    ),
    "best_decades": lambda w: reports.best_decades(w.read(DECADE_SUMMARY)),
    "rating_by_language": lambda w: reports.rating_by_language(
        read_ratings(w), w.read(DIM_LANGUAGE)
    ),
    "highest_rated_decade": lambda w: reports.highest_rated_decade(read_ratings(w)),
    "books_per_author": _report_books_per_author,
    "most_positive": lambda w: enrichment.sentiment_extremes(w.read(RAW_BOOKS)),
    "most_negative": lambda w: enrichment.sentiment_extremes(
        w.read(RAW_BOOKS), positive=False
    ),
    "sentiment_by_language": lambda w: enrichment.sentiment_by_language(
        w.read(RAW_BOOKS)
    ),
    "summary_preview": lambda w: enrichment.summary_preview(w.read(RAW_BOOKS)),
    "enriched_preview": lambda w: enrichment.enriched_preview(w.read(RAW_BOOKS)),
    "enrichment_coverage": lambda w: enrichment.coverage(w.read(RAW_BOOKS)),
    "theme_searches": _report_theme_searches,
    "new_authors_in_gold": _report_newest_authors,
    "new_years_in_gold": lambda w: load_checks.expected_years(
        w.read(PUBLICATION_TRENDS)
    ),
    "new_decade_in_gold": lambda w: load_checks.expected_decade(w.read(DECADE_SUMMARY)),
    "row_counts": row_counts,
    "storage": storage_report,
    "table_previews": previews,
}

# Reports included in the digest, mapped to their (label column, amount column).
_SUMMARY_REPORT_COLUMNS = {
    "top_authors": ("author_name", "avg_rating"),
    "language_comparison": ("language_name", "total_books"),
    "best_decades": ("decade", "avg_rating"),
    "highest_rated_decade": ("decade", "avg_rating"),
    "most_positive": ("title", "ai_sentiment"),
    "most_negative": ("title", "ai_sentiment"),
    "sentiment_by_language": ("language_code", "avg_sentiment"),
}


def digest(warehouse: Warehouse) -> DataFrame:
    """Union summary reports and theme searches as ``report``, rank, ``label`` and ``amount``."""

    def to_digest_rows(
        report_df: DataFrame, label_col: str, amount_col: str
    ) -> DataFrame:
        amount = col(amount_col).cast("double").alias("amount")
        return report_df.select("report", RANK, col(label_col).alias("label"), amount)

    summaries = [
        to_digest_rows(
            prepend_labels(REPORTS[name](warehouse), report=name), *summary_cols
        )
        for name, summary_cols in _SUMMARY_REPORT_COLUMNS.items()
    ]
    hits = _report_theme_searches(warehouse).withColumn(
        "report", format_string("search_%d", "query_id")
    )
    return union_all([*summaries, to_digest_rows(hits, "title", "score")])


def run_full_pipeline(
    warehouse: Warehouse,
    stage: str,
    increment_stage: str,
    enricher: enrichment.Enricher,
) -> DataFrame:
    """Run the full load, incremental load, enrichment and indexing, then return the digest."""
    load_stage(warehouse, stage)
    rebuild(warehouse)
    if load_id := append_stage(warehouse, increment_stage, "increment"):
        promote_load(warehouse, load_id)
    enrich_bronze(warehouse, enricher)
    build_index(warehouse, warehouse.read(RAW_BOOKS))
    return digest(warehouse)
