-- All versions of all records, each once, numbered in their order.
WITH both_feeds AS (
    SELECT DISTINCT * RENAME (reported_at AS changed_at), false AS deleted FROM vaccinations
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (change_type) RENAME (revised_at AS changed_at),
           change_type = 'delete' AS deleted
    FROM vaccination_revisions
)
SELECT *, row_number() OVER in_turn::INT AS version_number,
       lead(changed_at) OVER in_turn AS valid_to
FROM both_feeds
WINDOW in_turn AS (PARTITION BY record_id ORDER BY changed_at, revision_id NULLS FIRST)
