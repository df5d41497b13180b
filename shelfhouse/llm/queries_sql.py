"""Reference DuckDB SQL for the model-independent columns of the corpus queries."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

UNIGRAM_SCORES = f"""
WITH texts AS (
    SELECT doc_id, held_out, {_LOWERCASE_TEXT_EXPR} AS text FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_EXPR}, ' ')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
"""Requires a ``held_out`` column in ``documents``, because DuckDB has no CRC-32."""

WORD_STATISTICS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents
), windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place,
        unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM texts
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
), lined AS (
    SELECT *, [
        line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')
    ] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

KNOWN_SECRET_COUNTS = r"""
SELECT doc_id,
    len([
        found FOR found IN regexp_extract_all(
            coalesce(text, ''),
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2
        ) IF length(found) >= 6
    ]) AS n_assign,
    len([
        found FOR found IN regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+')
        IF length(found) >= 20
    ]) AS n_access,
    len([
        found FOR found IN regexp_extract_all(coalesce(text, ''), '[0-9a-f]+')
        IF length(found) >= 24
    ]) AS n_hex
FROM documents
"""
