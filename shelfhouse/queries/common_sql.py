"""Shared SQL fragments for the DuckDB reference queries.

Each rule is implemented as simply as possible, using natural keys and one row per fact. No logic
is shared with the Spark plans. Input tables must be registered as views with the same names.
"""

from collections.abc import Mapping

from shelfhouse.functions.languages import ALL_LANGUAGES, MAIN_LANGUAGES

BOOK_COLUMNS = """row_index, book_id, authors, original_publication_year, title, language_code,
    average_rating, image_url, description"""

YEAR = "TRY_CAST(round(original_publication_year) AS BIGINT)"
NAMES = "list_distinct([trim(n, ' ') FOR n IN string_split(authors, ',') IF trim(n, ' ') <> ''])"


def decade(year: str) -> str:
    """Return a SQL expression for the decade label of an integer year."""
    return f"(({year})::HUGEINT - ((({year}) % 10) + 10) % 10)::VARCHAR || 's'"


def tokens(text: str) -> str:
    """Return a SQL expression that splits text into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def rounded(expr: str, scale: int = 2) -> str:
    """Return a SQL expression that rounds a double half away from zero."""
    return f"(sign({expr}) * floor(abs({expr}) * 1e{scale} + 0.5 + 1e-9) / 1e{scale} + 0.0)"


def mean(expr: str = "average_rating") -> str:
    """Return a SQL aggregate for the mean to two decimal places, using integer arithmetic."""
    total = f"sum(round({expr} * 1e6)::HUGEINT)"
    count = f"count({expr})"
    hundredths = f"(abs({total}) + 5000 * {count}) // (10000 * {count})"
    return f"((sign({total}) * ({hundredths}))::DOUBLE / 100)"


def _language_name(names_by_code: Mapping[str, str]) -> str:
    map_entries = ", ".join(
        f"'{code}': '{name}'" for code, name in names_by_code.items()
    )
    return f"coalesce(MAP {{{map_entries}}}[language_code], language_code)"


_METRICS = f"""count(DISTINCT version) AS total_books, {mean()} AS avg_rating,
    {rounded("min(average_rating)")} AS min_rating,
    {rounded("max(average_rating)")} AS max_rating"""


def warehouse(
    initial: str = "raw_books", later: str | None = None, arrival: str = "1"
) -> str:
    """Return CTEs for Silver and Gold, named after the corresponding warehouse tables.

    ``later`` is the relation containing the incremental records. ``arrival`` is a SQL expression
    for their load sequence number, starting at 1.
    """
    incremental_sql = f"""
        UNION ALL SELECT {BOOK_COLUMNS}, {arrival} FROM {later} WHERE book_id >= 50001"""
    return f"""
    arrived AS (
        SELECT *, {YEAR} AS publication_year FROM (
            SELECT {BOOK_COLUMNS}, 0 AS arrival FROM {initial} {incremental_sql if later else ""})),
    founding AS (SELECT * FROM arrived QUALIFY arrival = min(arrival) OVER (PARTITION BY book_id)),
    named AS (SELECT book_id, arrival, unnest({NAMES}) AS author_name FROM arrived),
    dim_language AS (
        SELECT language_code, min(arrival) > 0 AS is_new, if(is_new,
            {_language_name(MAIN_LANGUAGES)}, {_language_name(ALL_LANGUAGES)}) AS language_name
        FROM arrived WHERE language_code IS NOT NULL GROUP BY language_code),
    dim_publication_year AS (
        SELECT publication_year, min(arrival) > 0 AS is_new, {decade("publication_year")} AS decade,
            CASE WHEN publication_year >= 2000 THEN '21st' WHEN is_new THEN '20th'
                WHEN publication_year >= 1000 THEN (publication_year // 100 + 1) || 'th'
                WHEN publication_year >= 0 THEN '1st Millennium' ELSE 'BC' END AS century
        FROM arrived WHERE publication_year IS NOT NULL GROUP BY publication_year),
    dim_book AS MATERIALIZED (
        SELECT row_number() OVER () AS version, * FROM (
            SELECT DISTINCT book_id, title, image_url, description, arrival > 0 AS is_new
            FROM founding)),
    dim_author AS (SELECT author_name, min(arrival) > 0 AS is_new FROM named GROUP BY author_name),
    bridge_book_author AS (
        SELECT version, author_name, min(arrival) > 0 AS is_new
        FROM named JOIN dim_book USING (book_id) GROUP BY version, author_name),
    fact_book_ratings AS (
        SELECT version, book_id, dim_book.title, language_code, publication_year, average_rating,
            is_new
        FROM founding JOIN dim_book USING (book_id)),
    gold_author_performance AS (
        SELECT author_name, {_METRICS},
            {rounded("max(average_rating) - min(average_rating)")} AS rating_range,
            min(publication_year) AS first_publication_year,
            max(publication_year) AS last_publication_year,
            last_publication_year - first_publication_year AS career_span_years
        FROM fact_book_ratings JOIN bridge_book_author USING (version) GROUP BY author_name),
    gold_language_summary AS (
        SELECT language_code, language_name, {_METRICS},
            {rounded("stddev_samp(average_rating)")} AS rating_stddev,
            {rounded("favg(average_rating) - any_value(overall)")} AS rating_vs_overall_avg
        FROM (SELECT *, favg(average_rating) OVER () AS overall FROM fact_book_ratings)
        JOIN dim_language USING (language_code) GROUP BY language_code, language_name),
    gold_publication_trends AS (
        SELECT publication_year, decade, century, {_METRICS},
            {rounded("stddev_samp(average_rating)")} AS rating_stddev
        FROM fact_book_ratings JOIN dim_publication_year USING (publication_year) GROUP BY ALL),
    gold_decade_summary AS (
        SELECT decade, century, sum(y.total_books)::BIGINT AS total_books,
            {mean("y.avg_rating")} AS avg_rating, min(y.min_rating) AS min_rating,
            max(y.max_rating) AS max_rating,
            row_number() OVER (ORDER BY min(publication_year))::INT AS rank_no
        FROM gold_publication_trends y GROUP BY decade, century)"""


INITIAL_WAREHOUSE = warehouse()
REFRESHED_WAREHOUSE = warehouse(later="incoming_books")
