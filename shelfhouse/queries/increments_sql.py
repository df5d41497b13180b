"""DuckDB reference SQL for the incremental load queries."""

from shelfhouse.queries.common_sql import (
    BOOK_COLUMNS,
    INITIAL_WAREHOUSE,
    NAMES,
    REFRESHED_WAREHOUSE,
    YEAR,
    decade,
    warehouse,
)
from shelfhouse.queries.gold_sql import OVERVIEW_OF_GOLD

ALL_BOOKS = f"(FROM raw_books UNION ALL SELECT {BOOK_COLUMNS} FROM incoming_books)"

GOLD_REFRESH = f"WITH {REFRESHED_WAREHOUSE} {OVERVIEW_OF_GOLD}"

NEW_BRONZE_ROWS = f"FROM {ALL_BOOKS} WHERE book_id >= 50001"

NEW_AUTHORS_IN_GOLD = f"""WITH {REFRESHED_WAREHOUSE}
    FROM gold_author_performance SEMI JOIN (FROM dim_author WHERE is_new) USING (author_name)"""

NEW_YEARS_IN_GOLD = f"""WITH {REFRESHED_WAREHOUSE}
    FROM gold_publication_trends WHERE publication_year IN (2023, 2024)"""

NEW_DECADE_IN_GOLD = f"""WITH {REFRESHED_WAREHOUSE}
    SELECT * EXCLUDE rank_no FROM gold_decade_summary WHERE decade = '2020s'"""

_EXPECTED_IN_GOLD = f"""
    SELECT kind, expected_value, century, total_books IS NOT NULL AS found, total_books, avg_rating
    FROM (
        SELECT 'author' AS kind, unnest({NAMES}) AS expected_value FROM incoming_books
        UNION SELECT 'year', {YEAR}::VARCHAR FROM incoming_books
        UNION SELECT 'decade', {decade(YEAR)} FROM incoming_books)
    LEFT JOIN (
        SELECT 'author' AS kind, author_name AS expected_value, * FROM gold_author_performance
        UNION ALL BY NAME SELECT 'year' AS kind, publication_year::VARCHAR AS expected_value, *
        FROM gold_publication_trends
        UNION ALL BY NAME SELECT 'decade' AS kind, decade AS expected_value, *
        FROM gold_decade_summary) USING (kind, expected_value)
    WHERE expected_value IS NOT NULL"""

GOLD_EXPECTED_VALUES = f"""
    SELECT 'stale' AS moment, * FROM (WITH {INITIAL_WAREHOUSE} {_EXPECTED_IN_GOLD})
    UNION ALL SELECT 'refreshed', * FROM (WITH {REFRESHED_WAREHOUSE} {_EXPECTED_IN_GOLD})"""

GOLD_AUTHOR_CHANGES = f"""
    SELECT author_name, if(b.total_books IS NULL, 'added', 'changed') AS change_kind,
        b.total_books AS books_before, a.total_books AS books_after,
        b.avg_rating AS rating_before, a.avg_rating AS rating_after,
        b.career_span_years AS span_before, a.career_span_years AS span_after
    FROM (WITH {REFRESHED_WAREHOUSE} FROM gold_author_performance) a
    LEFT JOIN (WITH {INITIAL_WAREHOUSE} FROM gold_author_performance) b USING (author_name)
    WHERE books_before IS DISTINCT FROM books_after OR rating_before IS DISTINCT FROM rating_after
        OR span_before IS DISTINCT FROM span_after"""

INCREMENT_ROW_OUTCOMES = """
    SELECT delivery_no, outcome, count(*) AS row_count, count(DISTINCT book_id) AS book_count
    FROM (
        SELECT *, CASE WHEN book_id IS NULL THEN 'no_id' WHEN book_id < 50001 THEN 'below_threshold'
            WHEN book_id IN (SELECT book_id FROM raw_books) THEN 'known_book' ELSE 'new_book'
        END AS outcome FROM incoming_books)
    GROUP BY ALL"""

INCREMENT_DRIFT_FROM_REBUILD = f"""
    SELECT publication_year,
        k.century AS kept_century, k.total_books AS kept_books, k.avg_rating AS kept_rating,
        r.century AS rebuilt_century, r.total_books AS rebuilt_books, r.avg_rating AS rebuilt_rating
    FROM (WITH {REFRESHED_WAREHOUSE} FROM gold_publication_trends) k
    FULL JOIN (WITH {warehouse(ALL_BOOKS)} FROM gold_publication_trends) r USING (publication_year)
    WHERE kept_century IS DISTINCT FROM rebuilt_century OR kept_books IS DISTINCT FROM rebuilt_books
        OR kept_rating IS DISTINCT FROM rebuilt_rating"""

UPSERT_LATEST_BOOKS = """
    SELECT book_id, authors, original_publication_year, title, language_code, average_rating,
        image_url, description,
        CASE WHEN NOT delivered THEN 'kept'
            WHEN book_id IN (SELECT book_id FROM raw_books) THEN 'updated' ELSE 'inserted'
        END AS outcome
    FROM (SELECT *, false AS delivered FROM raw_books
        UNION ALL BY NAME SELECT *, true AS delivered FROM incoming_books)
    WHERE book_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY book_id ORDER BY delivered DESC,
        changed_at DESC NULLS LAST, delivery_no DESC, row_index DESC NULLS LAST, authors,
        original_publication_year, title, language_code, average_rating, image_url, description)"""

_VALUE_COLUMNS = """authors, original_publication_year, title, language_code, average_rating, image_url,
    description"""

BOOK_CHANGE_HISTORY = f"""
    WITH winners AS (
        FROM (FROM raw_books UNION ALL BY NAME FROM incoming_books) WHERE book_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY book_id, changed_at
            ORDER BY delivery_no DESC NULLS LAST, row_index DESC NULLS LAST, {_VALUE_COLUMNS})),
    changes AS (
        FROM winners QUALIFY row({_VALUE_COLUMNS}) IS DISTINCT FROM
            lag(row({_VALUE_COLUMNS})) OVER (PARTITION BY book_id ORDER BY changed_at NULLS FIRST))
    SELECT book_id, (row_number() OVER by_time)::INT AS version_no, changed_at AS valid_from,
        lead(changed_at) OVER by_time AS valid_to, valid_to IS NULL AS is_current, {_VALUE_COLUMNS}
    FROM changes WINDOW by_time AS (PARTITION BY book_id ORDER BY changed_at NULLS FIRST)"""
