"""DuckDB reference implementations of the exact reports in `queries`, used to verify results in tests."""

RULE_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), spelled AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, list(word) OVER (own ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight,
        word = lag(word) OVER own AS stutters
    FROM spelled WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT *, len(eight) = 8 AND count(*) OVER (PARTITION BY doc_id, eight) > 1 AS has_twin FROM windows
), marked AS (
    SELECT *, bool_or(has_twin) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeats FROM twins
), counts AS (
    SELECT doc_id, count_if(repeats) AS repeats, count_if(stutters) AS stutters FROM marked GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0)::BIGINT AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * len(regexp_extract_all(body, '[A-Z]')) <= 30 * length(body)
        AND 100 * len(regexp_extract_all(body, '[0-9]')) <= 40 * length(body)
        AND 100 * len(regexp_extract_all(body, '!')) <= 30 * n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 100 * n_dup_lines <= 50 * len(lines)
        AND 100 * coalesce(stutters, 0) <= 25 * n_words AS kept
FROM texts LEFT JOIN counts USING (doc_id)
"""

REPEATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    ) AS sides(is_item, id, text)
), sized AS (
    SELECT *, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), starts AS (
    SELECT *, unnest(range(1, len(words) - size + 2)) AS start
    FROM (FROM sized UNION ALL FROM texts, (SELECT DISTINCT size FROM sized) WHERE NOT is_item)
), windows AS (
    SELECT is_item, id, start, size, array_to_string(words[start:start + size - 1], ' ') AS passage FROM starts
), hit_words AS (
    SELECT own.id, item.id AS item_id, unnest(range(own.start, own.start + own.size)) AS place
    FROM windows own JOIN windows item USING (passage) WHERE item.is_item AND NOT own.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
