WITH reported AS (
    SELECT DISTINCT record_id, reported_at, ${reports/people_of_record} AS people_reported
    FROM vaccinations
), revised AS (
    SELECT DISTINCT revision_id, record_id, revised_at, change_type,
           if(change_type = 'delete', 0, ${reports/people_of_record}) AS people_revised
    FROM vaccination_revisions
)
SELECT revision_id, record_id, change_type,
       (epoch_us(revised_at) - epoch_us(reported_at)) // 1000000 AS seconds_after,
       people_reported, people_revised
FROM revised JOIN reported USING (record_id)
WHERE revised_at BETWEEN reported_at AND reported_at + INTERVAL 168 HOUR
