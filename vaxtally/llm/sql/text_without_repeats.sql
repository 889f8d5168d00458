WITH texts AS (
    SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM placed
),
judged AS (
    SELECT *, place + 20 <= n_words
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
),
kept AS (
    SELECT doc_id, count(*) AS n_words, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept_text
    FROM covered
    GROUP BY doc_id
)
SELECT documents.doc_id, coalesce(kept.n_words, 0) AS n_words,
       coalesce(kept.n_removed, 0) AS n_removed,
       sha256(coalesce(kept.kept_text, '')) AS kept_sha256
FROM documents LEFT JOIN kept ON documents.doc_id IS NOT DISTINCT FROM kept.doc_id
