"""DuckDB reference SQL for the enrichment queries."""

from shelfhouse.queries.common_sql import YEAR, decade, mean, rounded, tokens
from shelfhouse.queries.increments_sql import ALL_BOOKS


def enriched(relation: str = "raw_books") -> str:
    """Return a subquery that adds ``ai_sentiment`` and ``ai_summary`` to ``relation``."""
    return rf"""(
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS text_no, description
        FROM (SELECT DISTINCT description FROM {relation} WHERE description IS NOT NULL)),
    in_order AS (
        SELECT text_no, unnest(found) AS word, unnest(list_prepend('', found)) AS previous
        FROM (SELECT text_no, {tokens("description")} AS found FROM texts)),
    scores AS (
        SELECT text_no, sum(sign(polarity) * if(previous IN ('not', 'no', 'never'), -1, 1))
            / (count(*) + 1) AS score
        FROM in_order JOIN opinion_words USING (word) WHERE polarity <> 0 GROUP BY text_no),
    sentences AS (
        SELECT text_no, generate_subscripts(found, 1) AS place, trim(unnest(found), ' ') AS sentence
        FROM (SELECT text_no, regexp_extract_all(description, '[^.!?\n]+[.!?]*') AS found
            FROM texts)),
    weights AS (
        SELECT text_no, place, sum(uses)::DOUBLE / count(*) AS weight FROM (
            SELECT text_no, place, count(*) OVER (PARTITION BY text_no, word) AS uses
            FROM (SELECT text_no, place, unnest({tokens("sentence")}) AS word FROM sentences)
            ANTI JOIN stop_words USING (word))
        GROUP BY ALL),
    summaries AS (
        SELECT text_no, string_agg(sentence, ' ' ORDER BY place) AS summary FROM (
            FROM sentences LEFT JOIN weights USING (text_no, place) WHERE sentence <> ''
            QUALIFY 2 >= row_number() OVER (
                PARTITION BY text_no ORDER BY coalesce(weight, 0) DESC, place))
        GROUP BY text_no)
    FROM {relation} LEFT JOIN (
        SELECT description, coalesce(score, 0) AS ai_sentiment, coalesce(summary, '') AS ai_summary
        FROM texts LEFT JOIN scores USING (text_no) LEFT JOIN summaries USING (text_no)
    ) USING (description))"""


def sentiment_extremes_sql(
    relation: str, direction: str, count: int = 5, characters: int = 150
) -> str:
    """Return SQL for the enriched rows with the highest (DESC) or lowest (ASC) sentiment."""
    return f"""
    SELECT row_number() OVER (ORDER BY ai_sentiment {direction}, book_id, title, description)::INT
        AS rank_no, title, ai_sentiment, description[:{characters}] AS description_preview
    FROM {relation} WHERE description IS NOT NULL QUALIFY rank_no <= {count}"""


def sentiment_by_language_sql(relation: str) -> str:
    """Return SQL that ranks the language codes of enriched rows by average sentiment."""
    return f"""
    SELECT row_number() OVER (ORDER BY avg_sentiment DESC, language_code)::INT AS rank_no, * FROM (
        SELECT language_code, count(*) AS book_count, {_AVG_SENTIMENT}
        FROM {relation} WHERE description IS NOT NULL GROUP BY ALL)"""


_AVG_SENTIMENT = f"{rounded('favg(ai_sentiment)', 3)} AS avg_sentiment"
_COVERAGE = """count(*) AS total_rows, count(ai_sentiment) AS rows_with_sentiment,
    count(ai_summary) AS rows_with_summary"""

SENTIMENT_ENRICH = f"SELECT row_index, book_id, title, ai_sentiment FROM {enriched()}"
SUMMARY_ENRICH = f"SELECT row_index, book_id, title, ai_summary FROM {enriched()}"
BRONZE_ENRICH = f"FROM {enriched()}"
ENRICHMENT_COVERAGE = f"SELECT {_COVERAGE} FROM {enriched()}"
MOST_POSITIVE = sentiment_extremes_sql(enriched(), "DESC")
MOST_NEGATIVE = sentiment_extremes_sql(enriched(), "ASC")
SENTIMENT_BY_LANGUAGE = sentiment_by_language_sql(enriched())

SENTIMENT_PREVIEW = f"""
    SELECT rank_no, title, description_preview, ai_sentiment
    FROM ({sentiment_extremes_sql(enriched(), "DESC", count=10, characters=100)})"""

APPEND_AFTER_ENRICHMENT = f"""
    SELECT 'enriched' AS moment, {_COVERAGE}, {_AVG_SENTIMENT} FROM {enriched()}
    UNION ALL SELECT 'appended', {_COVERAGE}, {_AVG_SENTIMENT}
    FROM (FROM {enriched()} UNION ALL BY NAME FROM incoming_books)
    UNION ALL SELECT 'backfilled', {_COVERAGE}, {_AVG_SENTIMENT} FROM {enriched(ALL_BOOKS)}"""

SENTIMENT_RATING_BY_DECADE = f"""
    SELECT {decade(YEAR)} AS decade, count(*) AS book_count, {_AVG_SENTIMENT},
        {mean()} AS avg_rating,
        if(count(DISTINCT ai_sentiment) > 1 AND count(DISTINCT average_rating) > 1,
            {rounded("corr(ai_sentiment, average_rating)", 3)}, NULL) AS correlation
    FROM {enriched()}
    WHERE description IS NOT NULL AND {YEAR} IS NOT NULL AND average_rating IS NOT NULL
    GROUP BY 1"""
