"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _count_matches_sql(pattern: str) -> str:
    return f"len(regexp_extract_all(text, '{pattern}'))"


def _word_windows_sql(width: int) -> str:
    """Build a subquery of the sliding windows over `texts.words`, each with its 1-based `start`."""
    return f"""(
        SELECT doc_id, start, array_to_string(words[start : start + {width - 1}], ' ') AS content
        FROM (SELECT doc_id, words, unnest(range(1, len(words) - {width - 2})) AS start FROM texts)
    )"""


_TEXTS_CTE = f"""texts AS (
    SELECT doc_id, text, regexp_extract_all(text, {_WORD_PATTERN}) AS words
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)"""

RULE_VERDICTS = f"""
WITH {_TEXTS_CTE},
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS word
        FROM (FROM {_word_windows_sql(5)} QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
    )
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN})) AS lines,
        len(words) AS n_words,
        length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        {_count_matches_sql("[#*$%&|<>]")} AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        {_count_matches_sql("[A-Z]")} AS n_capitals,
        {_count_matches_sql(r"[A-Za-z]|[^\x00-\x7F]")} AS n_letters,
        len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_echoes
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * n_letters >= 40 * word_chars
        AND 100 * n_capitals <= 50 * n_letters
        AND 100 * n_dup_lines <= 40 * len(lines)
        AND 100 * n_echoes <= 30 * n_words AS kept
FROM measured
"""

REPEATED_PASSAGES = f"""
WITH {_TEXTS_CTE},
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM {_word_windows_sql(50)} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
    ) AS words
    FROM documents
),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
    FROM (
        SELECT doc_id, content FROM {_word_windows_sql(4)}
        UNION SELECT doc_id, array_to_string(words, ' ') FROM texts WHERE len(words) BETWEEN 1 AND 3
    )
),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM shingles a JOIN shingles b USING (content)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT
    doc_id,
    coalesce(min(n), 0) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM shingles) USING (doc_id)
GROUP BY doc_id
"""
