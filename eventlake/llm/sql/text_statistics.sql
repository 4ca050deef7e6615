WITH docs AS (SELECT * FROM {{document_words}}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, CASE WHEN count(*) OVER eight = 8 THEN string_agg(word, ' ') OVER eight END AS passage FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
marked AS (SELECT doc_id, place, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS repeated FROM windows),
covered AS (SELECT doc_id FROM marked QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)),
repeats AS (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines FROM docs
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
