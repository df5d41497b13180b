"""DuckDB SQL equivalents of the end-to-end warehouse queries."""

from shelfhouse.model import CORE_TABLES, RAW_BOOKS
from shelfhouse.queries import gold_sql
from shelfhouse.queries.common_sql import warehouse
from shelfhouse.queries.enrichment_sql import (
    sentiment_by_language_sql,
    enriched,
    sentiment_extremes_sql,
)
from shelfhouse.queries.increments_sql import ALL_BOOKS
from shelfhouse.queries.search_sql import MATCH_RANK, THEMES, matches
from shelfhouse.queries.stages_sql import STAGED_RECORDS

_ALL_STAGED = "(FROM first_records UNION ALL FROM increment_records)"


def _row_counts_sql(
    bronze: str, initial: str, incremental: str | None = None, arrival_expr: str = "1"
) -> str:
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table.layer}' AS layer, '{table.name}' AS table_name, count(*) AS row_count "
        f"FROM {bronze if table == RAW_BOOKS else table.name}"
        for table in CORE_TABLES
    )
    return f"(WITH {warehouse(initial, incremental, arrival_expr)} {counts_sql})"


WAREHOUSE_FULL_LOAD = (
    f"WITH {STAGED_RECORDS} FROM {_row_counts_sql('first_records', 'first_records')}"
)

WAREHOUSE_INCREMENTAL_LOAD = f"""WITH {STAGED_RECORDS}
    SELECT status, table_name, row_count FROM (
        SELECT 'BEFORE LOAD' AS status, * FROM {_row_counts_sql("first_records", "first_records")}
        UNION ALL
        SELECT 'AFTER LOAD', * FROM {_row_counts_sql(_ALL_STAGED, "first_records", "increment_records")})
    WHERE table_name IN ('raw_books', 'dim_book', 'dim_author', 'fact_book_ratings',
        'gold_author_performance', 'gold_publication_trends')"""

WAREHOUSE_RESUME_AFTER_STOP = f"""
    SELECT unnest(['resumed', 'replayed']) AS moment, table_name, row_count
    FROM {_row_counts_sql(ALL_BOOKS, "raw_books", "incoming_books")}"""

ROW_COUNTS_AFTER_ALL_DELIVERIES = f"""
    SELECT table_name, row_count FROM
    {_row_counts_sql(ALL_BOOKS, "raw_books", "incoming_books", "dense_rank() OVER (ORDER BY delivery_no)")}
"""

WAREHOUSE_FULL_RUN = f"""
    WITH {STAGED_RECORDS}, {warehouse("first_records", "increment_records")},
    bronze AS (FROM {enriched(_ALL_STAGED)})
    SELECT 'top_authors' AS report, rank_no, author_name AS label, avg_rating AS amount
    FROM ({gold_sql.TOP_AUTHORS_OF_GOLD})
    UNION ALL SELECT 'language_comparison', rank_no, language_name, total_books
    FROM ({gold_sql.LANGUAGE_COMPARISON_OF_GOLD})
    UNION ALL SELECT 'best_decades', rank_no, decade, avg_rating
    FROM ({gold_sql.BEST_DECADES_OF_GOLD})
    UNION ALL SELECT 'highest_rated_decade', 1, decade, avg_rating
    FROM ({gold_sql.HIGHEST_RATED_DECADE_OF_SILVER})
    UNION ALL SELECT 'most_positive', rank_no, title, ai_sentiment
    FROM ({sentiment_extremes_sql("bronze", "DESC")})
    UNION ALL SELECT 'most_negative', rank_no, title, ai_sentiment
    FROM ({sentiment_extremes_sql("bronze", "ASC")})
    UNION ALL SELECT 'sentiment_by_language', rank_no, language_code, avg_sentiment
    FROM ({sentiment_by_language_sql("bronze")})
    UNION ALL SELECT 'search_' || query_id, {MATCH_RANK}, title, score
    FROM {matches(THEMES, "bronze")} QUALIFY rank_no <= 5"""
