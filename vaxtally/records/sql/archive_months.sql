SELECT date_trunc('month', administration_date)::DATE AS month_start,
       count(*) AS records,
       count(*) FILTER (reported_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00') AS added_records,
       sum(${reports/people_of_record})::BIGINT AS people
FROM (${records/distinct_rows})
GROUP BY ALL
