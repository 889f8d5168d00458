SELECT record_id, ${records/content_columns}, changed_at, revision_id
FROM (${records/versions})
WHERE valid_to IS NULL AND NOT deleted
