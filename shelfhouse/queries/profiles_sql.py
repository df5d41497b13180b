"""DuckDB reference SQL for the exact profiling queries."""

from shelfhouse.functions.languages import ALL_LANGUAGES
from shelfhouse.model import BOOK_RECORD_SCHEMA, TEXT
from shelfhouse.queries.common_sql import NAMES, tokens

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
        count(*) - count({column.name}) AS null_count,
        count(DISTINCT {column.name}) AS distinct_count,
        {f"max(length({column.name}))" if column.dataType == TEXT else "NULL"}::BIGINT AS max_length
    FROM {table}"""
    for table in ("raw_books", "incoming_books")
    for column in BOOK_RECORD_SCHEMA
)

_QUALITY_CHECKS = {
    "no_book_id": "book_id IS NULL",
    "no_author": f"authors IS NULL OR len({NAMES}) = 0",
    "fractional_year": "original_publication_year % 1 <> 0",
    "implausible_year": "original_publication_year NOT BETWEEN -3000 AND 2100",
    "unnamed_language": f"language_code NOT IN {tuple(ALL_LANGUAGES)}",
    "rating_off_scale": "average_rating NOT BETWEEN 1 AND 5",
    "description_without_words": f"len({tokens('description')}) = 0",
}

BRONZE_DOUBTFUL_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{check_name}' AS doubt, count(*) AS row_count,
        count(*) FILTER ({predicate}) AS doubtful_rows,
        min(book_id) FILTER ({predicate}) AS example_book_id
    FROM {table}"""
    for table in ("raw_books", "incoming_books")
    for check_name, predicate in _QUALITY_CHECKS.items()
)

CONFLICTING_BOOK_VERSIONS = """
    SELECT book_id, count(*) AS row_count,
        count(DISTINCT [title, image_url, description]) AS version_count,
        count(DISTINCT average_rating) AS rating_count, row_count * version_count AS fact_count
    FROM raw_books WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(*) > 1"""
