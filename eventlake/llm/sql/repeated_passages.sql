WITH docs AS (SELECT * FROM {{document_words}}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER fifty) AS passage FROM placed
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
),
repeats AS (SELECT doc_id, place, 1 AS repeated FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
kept AS (
    SELECT doc_id, place, word FROM placed LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
),
remains AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remaining FROM kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remaining, '')) AS kept_sha256
FROM docs LEFT JOIN remains USING (doc_id)
