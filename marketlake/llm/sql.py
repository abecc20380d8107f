"""Independent DuckDB SQL reference implementations of selected corpus queries, used in tests."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

_LOWERCASE_WORDS_CTE = f"""
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN}) AS words
    FROM documents)"""

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE {_LOWERCASE_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3]))) AS shingle
    FROM worded),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) WHERE a != b GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON a = one.doc_id JOIN sizes other ON b = other.doc_id
    WHERE 100 * shared.n >= 90 * (one.n + other.n - shared.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON reached = a)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

# The final filter decision depends on calibration, so it is tested separately.
TEXT_COUNTS_SQL = f"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts),
runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text run
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
recurring AS (SELECT * FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM recurring, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)"""
