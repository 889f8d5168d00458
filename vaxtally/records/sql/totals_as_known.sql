WITH publications AS (
    SELECT day::DATE AS known_on, day AT TIME ZONE 'UTC' AS cut_off
    FROM generate_series(TIMESTAMP '2021-04-01', TIMESTAMP '2023-04-01', INTERVAL 3 MONTH) AS t(day)
)
SELECT known_on, region, date_trunc('month', administration_date)::DATE AS month_start,
       count(*) AS records, sum(${reports/people_of_record})::BIGINT AS people
FROM (${records/versions}) AS versions
JOIN publications ON changed_at < cut_off AND coalesce(valid_to >= cut_off, true)
WHERE NOT deleted
GROUP BY ALL
