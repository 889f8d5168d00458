SELECT min(record_id) AS first_record_id, ${records/content_columns},
       count(*) AS copies, count(DISTINCT record_id) AS submissions
FROM vaccinations
GROUP BY ALL
