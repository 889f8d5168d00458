SELECT site_id, administration_date, site_type, count(*) AS records,
       sum(${reports/people_of_record})::BIGINT AS people,
       count(*) FILTER ((reported_at AT TIME ZONE 'UTC')::DATE > administration_date + 7)
           AS late_records
FROM (${records/distinct_rows}) AS records
LEFT JOIN sites USING (site_id)
GROUP BY site_id, administration_date, site_type
