"""DuckDB SQL equivalents of the stage queries, assuming well-formed CSV quoting."""

from shelfhouse.queries.common_sql import BOOK_COLUMNS

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^,\n]*)'


def _parse_integer(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS BIGINT), NULL)"


def _parse_decimal(expr: str) -> str:
    parsed = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '[-+.0-9eE]+') AND isfinite({parsed}), {parsed}, NULL)"


STAGED_RECORDS = rf"""
    lines AS (
        SELECT file_id, stage_name, file_name, regexp_replace(unnest(regexp_extract_all(
            regexp_replace(file_text, '^[^\n]*', '') || chr(10), '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\r?\n'
        )), '\r?\n$', '') AS record_text
        FROM stage_files),
    fields AS (
        SELECT *, [if(v IN ('', 'NULL', 'null'), NULL, v) FOR v IN [
            if(starts_with(q, '"'), replace(q[2:-2], '""', '"'), q)
            FOR q IN regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1)]] AS f
        FROM lines WHERE record_text <> ''),
    staged AS (
        SELECT file_id, stage_name, file_name, record_text,
            {_parse_integer("f[1]")} AS row_index, {_parse_integer("f[2]")} AS book_id, f[3] AS authors,
            {_parse_decimal("f[4]")} AS original_publication_year, f[5] AS title, f[6] AS language_code,
            {_parse_decimal("f[7]")} AS average_rating, f[8] AS image_url, f[9] AS description,
            CASE WHEN len(f) <> 9 THEN NULL
                WHEN f[1] IS NOT NULL AND row_index IS NULL THEN 'row_index'
                WHEN f[2] IS NOT NULL AND book_id IS NULL THEN 'book_id'
                WHEN f[4] IS NOT NULL AND original_publication_year IS NULL
                    THEN 'original_publication_year'
                WHEN f[7] IS NOT NULL AND average_rating IS NULL THEN 'average_rating'
            END AS bad_column,
            CASE WHEN len(f) <> 9 THEN 'field_count' WHEN bad_column IS NOT NULL THEN 'bad_number'
            END AS reason
        FROM fields),
    first_records AS (
        SELECT {BOOK_COLUMNS} FROM staged WHERE reason IS NULL AND stage_name = 'books_stage'),
    increment_records AS (
        SELECT {BOOK_COLUMNS} FROM staged WHERE reason IS NULL
            AND stage_name = 'books_incremental_stage' AND file_name = 'book_incremental.csv')"""

STAGE_FILE_LISTING = """
    SELECT file_id, stage_name, file_name, strlen(file_text) AS size_bytes FROM stage_files"""

STAGE_RAW_SCAN = r"""
    SELECT file_id, stage_name, unnest(regexp_split_to_array(
        regexp_replace(file_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line_text
    FROM stage_files WHERE file_text <> ''"""

BRONZE_LOAD_STAGE = f"WITH {STAGED_RECORDS} FROM first_records"

BRONZE_APPEND_NAMED_FILE = (
    f"WITH {STAGED_RECORDS} FROM raw_books UNION ALL FROM increment_records"
)

BRONZE_REJECTED_RECORDS = f"""WITH {STAGED_RECORDS}
    SELECT file_id, reason, bad_column, record_text FROM staged
    WHERE stage_name = 'books_stage' AND reason IS NOT NULL"""

BRONZE_LOAD_REPORT = f"""WITH {STAGED_RECORDS}
    SELECT file_id, file_name, count(record_text) AS rows_parsed,
        count(record_text) - count(reason) AS rows_loaded, count(reason) AS rows_rejected,
        CASE WHEN rows_rejected = 0 THEN 'loaded' WHEN rows_loaded = 0 THEN 'failed'
            ELSE 'partly_loaded' END AS status
    FROM stage_files LEFT JOIN staged USING (file_id, stage_name, file_name)
    WHERE stage_name = 'books_stage' GROUP BY file_id, file_name"""

BRONZE_LOAD_NEW_FILES = f"""WITH {STAGED_RECORDS},
    eligible AS (
        SELECT file_id, if(file_id % 2 <> 0, 1, 2) AS landed,
            count(record_text) - count(reason) AS sound
        FROM stage_files LEFT JOIN staged USING (file_id, stage_name, file_name)
        WHERE stage_name = 'books_stage'
            OR stage_name = 'books_incremental_stage' AND file_name = 'book_incremental.csv'
        GROUP BY file_id)
    SELECT run_no::INT AS run_no, file_id, if(run_no IN (landed, 4), 'taken', 'skipped') AS status,
        if(status = 'taken', sound, 0) AS rows_added,
        (sum(sound) OVER (PARTITION BY run_no))::BIGINT AS bronze_rows
    FROM eligible JOIN range(1, 5) runs(run_no) ON run_no >= landed"""
