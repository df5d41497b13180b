"""DuckDB reference SQL for the Gold and report queries, excluding arbitrary surrogate keys."""

from shelfhouse.queries.common_sql import INITIAL_WAREHOUSE, NAMES, YEAR, decade, mean

_METRIC_COLUMNS = "total_books, avg_rating, min_rating, max_rating"

OVERVIEW_OF_GOLD = f"""
    SELECT 'gold_author_performance' AS table_name, author_name AS label, {_METRIC_COLUMNS}
    FROM gold_author_performance
    UNION ALL SELECT 'gold_language_summary', language_code, {_METRIC_COLUMNS} FROM gold_language_summary
    UNION ALL SELECT 'gold_publication_trends', publication_year::VARCHAR, {_METRIC_COLUMNS}
    FROM gold_publication_trends
    UNION ALL SELECT 'gold_decade_summary', decade || '/' || century, {_METRIC_COLUMNS}
    FROM gold_decade_summary"""

TOP_AUTHORS_OF_GOLD = """
    SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, author_name)::INT AS rank_no,
        author_name, total_books, avg_rating, career_span_years
    FROM gold_author_performance WHERE total_books >= 3 QUALIFY rank_no <= 10"""

LANGUAGE_COMPARISON_OF_GOLD = """
    SELECT row_number() OVER (ORDER BY total_books DESC, language_name, language_code)::INT
        AS rank_no, language_name, total_books, avg_rating, rating_vs_overall_avg
    FROM gold_language_summary"""

BEST_DECADES_OF_GOLD = """
    SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, decade, century)::INT AS rank_no,
        decade, century, total_books, avg_rating
    FROM (SELECT * EXCLUDE rank_no FROM gold_decade_summary) QUALIFY rank_no <= 10"""

HIGHEST_RATED_DECADE_OF_SILVER = f"""
    SELECT decade, {mean()} AS avg_rating
    FROM fact_book_ratings JOIN dim_publication_year USING (publication_year)
    WHERE average_rating IS NOT NULL GROUP BY decade ORDER BY avg_rating DESC, decade LIMIT 1"""

GOLD_BUILD_ALL = f"WITH {INITIAL_WAREHOUSE} {OVERVIEW_OF_GOLD}"
GOLD_AUTHOR_PERFORMANCE = f"WITH {INITIAL_WAREHOUSE} FROM gold_author_performance"
GOLD_LANGUAGE_SUMMARY = f"WITH {INITIAL_WAREHOUSE} FROM gold_language_summary"
GOLD_PUBLICATION_TRENDS = f"WITH {INITIAL_WAREHOUSE} FROM gold_publication_trends"
GOLD_DECADE_SUMMARY = f"WITH {INITIAL_WAREHOUSE} FROM gold_decade_summary"
TOP_AUTHORS = f"WITH {INITIAL_WAREHOUSE} {TOP_AUTHORS_OF_GOLD}"
LANGUAGE_COMPARISON = f"WITH {INITIAL_WAREHOUSE} {LANGUAGE_COMPARISON_OF_GOLD}"
BEST_DECADES = f"WITH {INITIAL_WAREHOUSE} {BEST_DECADES_OF_GOLD}"
HIGHEST_RATED_DECADE = f"WITH {INITIAL_WAREHOUSE} {HIGHEST_RATED_DECADE_OF_SILVER}"

RATING_BY_LANGUAGE = f"""WITH {INITIAL_WAREHOUSE}
    SELECT language_name, {mean()} AS avg_rating
    FROM fact_book_ratings JOIN dim_language USING (language_code) GROUP BY language_name"""

BOOKS_PER_AUTHOR = f"""WITH {INITIAL_WAREHOUSE}
    SELECT author_name, count(*) AS total_books FROM bridge_book_author GROUP BY author_name"""

RATING_CUBE = f"""WITH {INITIAL_WAREHOUSE}
    SELECT ['language_decade', 'language', 'decade', 'all'][1 + grouping(language_code, decade)]
        AS grain, language_code, decade, count(*) AS fact_count,
        count(DISTINCT version) AS total_books, {mean()} AS avg_rating
    FROM fact_book_ratings LEFT JOIN dim_publication_year USING (publication_year)
    GROUP BY CUBE (language_code, decade) HAVING count(*) > 0"""

TOP_AUTHORS_PER_LANGUAGE = f"""WITH {INITIAL_WAREHOUSE}
    SELECT language_code, row_number() OVER (PARTITION BY language_code
        ORDER BY avg_rating DESC NULLS LAST, author_name)::INT AS rank_no,
        author_name, total_books, avg_rating
    FROM (
        SELECT language_code, author_name, count(DISTINCT version) AS total_books,
            {mean()} AS avg_rating
        FROM fact_book_ratings JOIN bridge_book_author USING (version) GROUP BY ALL)
    WHERE language_code IS NOT NULL AND total_books >= 3 QUALIFY rank_no <= 10"""

TOP_BOOKS_PER_DECADE = f"""
    WITH rated AS (
        SELECT {decade(YEAR)} AS decade, book_id, min(title) AS title, {mean()} AS avg_rating
        FROM raw_books
        WHERE book_id IS NOT NULL AND {YEAR} IS NOT NULL AND average_rating IS NOT NULL
        GROUP BY ALL),
    bylines AS (
        SELECT book_id, string_agg(DISTINCT name, ', ' ORDER BY name) AS names
        FROM (SELECT book_id, unnest({NAMES}) AS name FROM raw_books) GROUP BY book_id)
    SELECT decade,
        row_number() OVER (PARTITION BY decade ORDER BY avg_rating DESC, book_id)::INT AS rank_no,
        book_id, title, coalesce(names, '') AS author_names, avg_rating
    FROM rated LEFT JOIN bylines USING (book_id) QUALIFY rank_no <= 10"""

AUTHOR_CAREER_TIMELINE = f"""WITH {INITIAL_WAREHOUSE}
    SELECT author_name, publication_year, total_books,
        (sum(total_books) OVER career)::BIGINT AS books_so_far, avg_rating,
        publication_year - lag(publication_year) OVER career AS gap_years,
        round(avg_rating - lag(avg_rating) OVER career, 2) AS rating_change
    FROM (
        SELECT author_name, publication_year, count(DISTINCT version) AS total_books,
            {mean()} AS avg_rating
        FROM fact_book_ratings JOIN bridge_book_author USING (version)
        WHERE publication_year IS NOT NULL GROUP BY ALL)
    WINDOW career AS (PARTITION BY author_name ORDER BY publication_year)"""
