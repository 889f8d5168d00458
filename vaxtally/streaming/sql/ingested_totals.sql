SELECT administration_date, region, count(*) AS records,
       sum(${reports/people_of_record})::BIGINT AS people
FROM (${sources/delivered_records})
WHERE file_id IN (SELECT min(file_id) FROM vaccination_files GROUP BY content)
GROUP BY administration_date, region
