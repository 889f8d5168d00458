SELECT record_id, version_number, revision_id, changed_at AS valid_from, valid_to, deleted,
       ${records/content_columns}
FROM (${records/versions})
