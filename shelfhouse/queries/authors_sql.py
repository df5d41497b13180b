"""DuckDB reference SQL for the author queries that have exact results."""

from shelfhouse.queries.common_sql import NAMES, mean

_MENTIONS = f"(SELECT DISTINCT book_id, unnest({NAMES}) AS author_name FROM raw_books)"

COAUTHOR_PAIRS = f"""
    SELECT a.author_name AS author_a, b.author_name AS author_b,
        count(DISTINCT book_id) AS shared_books, {mean()} AS avg_rating
    FROM {_MENTIONS} a JOIN {_MENTIONS} b USING (book_id) JOIN raw_books USING (book_id)
    WHERE a.author_name < b.author_name GROUP BY ALL"""

COAUTHOR_GROUPS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED (
        SELECT DISTINCT a.author_name AS one, b.author_name AS other
        FROM {_MENTIONS} a JOIN {_MENTIONS} b USING (book_id)),
    circles(author_name, group_name) USING KEY (author_name) AS (
        SELECT one, min(other) FROM pairs GROUP BY one
        UNION ALL
        SELECT other, min(changed.group_name)
        FROM circles changed JOIN pairs ON one = changed.author_name
        JOIN recurring.circles known ON known.author_name = other
        WHERE changed.group_name < known.group_name GROUP BY other)
    SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM circles"""

AUTHOR_NAME_VARIANTS = rf"""
    SELECT author_name,
        first(author_name) OVER (PARTITION BY folded ORDER BY book_count DESC, author_name)
            AS preferred_name,
        book_count, count(*) OVER (PARTITION BY folded) AS variant_count
    FROM (
        SELECT author_name, count(book_id) AS book_count,
            regexp_replace(lower(strip_accents(author_name)), '[^\p{{L}}\p{{N}}]', '', 'g')
                AS folded
        FROM {_MENTIONS} GROUP BY author_name)
    WHERE folded <> '' QUALIFY variant_count > 1"""
