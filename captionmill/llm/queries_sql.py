"""DuckDB reference implementations of the queries that can be expressed in SQL. Not optimized for scale."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DOCUMENT_QUALITY = rf"""
WITH parts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body, {_WORDS_SQL.format(text="body")} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
runs AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(list_zip(words, words[2:], words[3:], true)) AS run
    FROM parts),
windows AS (SELECT * FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM windows, range(3) AS steps(step) GROUP BY doc_id),
counts AS (
    SELECT doc_id, host, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 100 * n_dup_lines > 30 * len(lines) AS rule_failed
    FROM parts LEFT JOIN repeats USING (doc_id)),
hosts AS (
    SELECT host, count(*) AS size, count(*) FILTER (rule_failed) AS failures
    FROM counts WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT avg(failures / size) AS mean, avg(1 / size) AS chance,
        var_pop(failures / size) - mean * (1 - mean) * chance AS excess,
        if(excess > 1e-12, least(greatest(mean * (1 - mean) * (1 - chance) / excess - 1, 2), 1000), 1000) AS strength
    FROM hosts),
rates AS (SELECT host, (failures + mean * strength) / (size + strength) AS host_failure_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host, host_failure_rate
FROM counts LEFT JOIN rates USING (host)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE parts AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, unnest(list_zip(words, words[2:], len(words) > 1)) AS shingle FROM parts),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM parts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shares AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shares JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, component_id = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
