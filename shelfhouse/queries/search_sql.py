"""DuckDB SQL equivalents of the search queries."""

from shelfhouse.plans.search import THEME_QUERIES
from shelfhouse.queries.common_sql import mean, tokens
from shelfhouse.queries.increments_sql import ALL_BOOKS

THEMES = f"""(
    SELECT generate_subscripts(texts, 1) AS query_id, unnest(texts) AS query
    FROM (SELECT {list(THEME_QUERIES)} AS texts))"""


def index(books: str = "raw_books") -> str:
    """Return the ``documents`` and ``postings`` CTEs over ``books``."""
    return f"""
    documents AS (
        SELECT book_id, title, authors, description,
            {tokens("concat_ws(' ', title, authors, description)")} AS found
        FROM {books} WHERE book_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY book_id ORDER BY title, authors, description)),
    postings AS (
        SELECT term, book_id, count(*) AS term_count, doc_length,
            count(*) OVER (PARTITION BY term) AS doc_count
        FROM (SELECT book_id, len(found) AS doc_length, unnest(found) AS term FROM documents)
        GROUP BY term, book_id, doc_length)"""


def matches(queries: str, books: str = "raw_books") -> str:
    """Return a subquery of the documents matching each of ``queries``, with BM25 scores."""
    return f"""(
    WITH {index(books)},
    scores AS (
        SELECT query_id, book_id, sum(round(1e6
            * ln(1 + ((SELECT count(*) FROM documents) - doc_count + 0.5) / (doc_count + 0.5))
            * 2.2 * term_count / (term_count
                + 1.2 * (0.25 + 0.75 * doc_length / (SELECT avg(len(found)) FROM documents)))
        )) / 1e6 AS score
        FROM (SELECT query_id, unnest(list_distinct({tokens("query")})) AS term FROM {queries})
        JOIN postings USING (term) GROUP BY query_id, book_id)
    FROM scores JOIN {queries} USING (query_id) JOIN documents USING (book_id))"""


MATCH_RANK = """
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, book_id)::INT AS rank_no"""

SEARCH_INDEX = f"WITH {index()} FROM postings"

SEARCH_INDEX_REFRESH = f"""WITH {index(ALL_BOOKS)}
    SELECT term, doc_count, sum(term_count)::BIGINT AS total_count,
        coalesce(previous, 0) AS previous_doc_count
    FROM postings
    LEFT JOIN (SELECT DISTINCT term, doc_count AS previous FROM ({SEARCH_INDEX})) USING (term)
    GROUP BY ALL"""

TEXT_SEARCH = f"""
    SELECT query, {MATCH_RANK}, book_id, score, title, authors, description
    FROM {matches(THEMES)} QUALIFY rank_no <= 5"""

SEARCH_WELL_RATED_BOOKS = f"""
    SELECT query, {MATCH_RANK}, book_id, title, score, avg_rating
    FROM {matches(THEMES)}
    JOIN (SELECT book_id, {mean()} AS avg_rating FROM raw_books GROUP BY book_id) USING (book_id)
    WHERE avg_rating >= 4 QUALIFY rank_no <= 5"""


def responses(books: str) -> str:
    """Return SQL for the saved search responses, omitting the JSON text (format unspecified)."""
    return f"""
    WITH bodies AS (
        SELECT request_id, if(json_valid(request_json), request_json, 'null') AS body
        FROM search_requests),
    valid AS (
        SELECT request_id AS query_id, body ->> '$.query' AS query,
            TRY_CAST(body ->> '$.limit' AS HUGEINT) AS wanted
        FROM bodies
        WHERE json_type(body, '$.query') = 'VARCHAR'
            AND json_type(body, '$.limit') = 'UBIGINT' AND wanted >= 1
            AND json_array_length(body, '$.columns') > 0
            AND list_has_all(['title', 'authors', 'description'],
                [coalesce(c, '') FOR c IN json_extract_string(body, '$.columns[*]')])),
    hits AS (
        SELECT query_id, book_id, {MATCH_RANK} FROM {matches("valid", books)}
        QUALIFY rank_no <= wanted)
    SELECT request_id, query_id IS NOT NULL AS is_valid, hit_count, book_ids
    FROM search_requests LEFT JOIN (
        SELECT query_id, count(book_id) AS hit_count,
            coalesce(string_agg(book_id, ',' ORDER BY rank_no), '') AS book_ids
        FROM valid LEFT JOIN hits USING (query_id) GROUP BY query_id
    ) ON query_id = request_id"""


TEXT_SEARCH_JSON = responses("raw_books")

SEARCH_STORED_INDEX = f"""
    SELECT 'first' AS moment, * FROM ({TEXT_SEARCH_JSON})
    UNION ALL SELECT 'refreshed', * FROM ({responses(ALL_BOOKS)})"""


def _text(key: str) -> str:
    return (
        f"if(json_type(book, '$.{key}') = 'VARCHAR', book ->> '$.{key}', NULL) AS {key}"
    )


LOGGED_RESPONSES = """(
    SELECT *, if(json_type(body, '$.results') = 'ARRAY', json_extract(body, '$.results[*]'), NULL)
        AS books,
        CASE WHEN body IS NULL THEN 'malformed' WHEN books IS NULL THEN 'error'
            WHEN len(books) = 0 THEN 'empty' ELSE 'hit' END AS status
    FROM (SELECT DISTINCT *, if(json_valid(response_json), response_json, NULL) AS body
        FROM search_log))"""

PARSE_SEARCH_RESPONSES = f"""
    SELECT response_id, rank_no::INT AS rank_no, request_id, status,
        {_text("title")}, {_text("authors")}, {_text("description")}
    FROM (
        SELECT *, generate_subscripts(books, 1) AS rank_no, unnest(books) AS book
        FROM {LOGGED_RESPONSES}
        UNION ALL SELECT *, 0, NULL FROM {LOGGED_RESPONSES} WHERE status <> 'hit')"""
