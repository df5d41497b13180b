"""DuckDB SQL for the final results of the streaming queries."""

from shelfhouse.queries.common_sql import BOOK_COLUMNS, NAMES, mean, warehouse
from shelfhouse.queries.enrichment_sql import enriched
from shelfhouse.queries.gold_sql import OVERVIEW_OF_GOLD
from shelfhouse.queries.search_sql import LOGGED_RESPONSES
from shelfhouse.queries.stages_sql import STAGED_RECORDS

STREAM_STAGE_TO_BRONZE = f"""WITH {STAGED_RECORDS}
    SELECT file_id, {BOOK_COLUMNS} FROM staged
    WHERE reason IS NULL AND stage_name = 'books_incremental_stage'"""

INCREMENTAL_FILE_STREAM = f"""
    WITH landed AS ({STREAM_STAGE_TO_BRONZE}),
    {warehouse(later="landed", arrival="dense_rank() OVER (ORDER BY file_id)")}
    {OVERVIEW_OF_GOLD}"""

STREAM_DELIVERIES_TO_GOLD = f"""
    WITH {warehouse(later="incoming_books", arrival="dense_rank() OVER (ORDER BY delivery_no)")}
    FROM gold_author_performance"""

STREAM_ENRICH_ARRIVALS = f"""
    SELECT delivery_no, row_index, book_id, ai_sentiment, ai_summary
    FROM {enriched("incoming_books")}"""

STREAM_NEW_AUTHORS = f"""
    SELECT author_name, min(delivery_no) AS first_delivery_no
    FROM (SELECT delivery_no, unnest({NAMES}) AS author_name FROM incoming_books
        WHERE book_id >= 50001)
    ANTI JOIN (SELECT unnest({NAMES}) AS author_name FROM raw_books) USING (author_name)
    GROUP BY author_name"""

STREAM_DAILY_CHANGES = f"""
    SELECT changed_at::DATE AS change_date, language_code, count(*) AS row_count,
        {mean()} AS avg_rating
    FROM incoming_books WHERE changed_at IS NOT NULL GROUP BY ALL"""

STREAM_SEARCH_OUTCOMES = f"""
    SELECT answered_at::DATE AS answer_date, request_id, count(*) AS responses,
        count(*) FILTER (status = 'empty') AS empty_responses,
        count(*) FILTER (status IN ('malformed', 'error')) AS failed_responses,
        coalesce(sum(len(books)), 0)::BIGINT AS books_returned
    FROM {LOGGED_RESPONSES} GROUP BY ALL"""
