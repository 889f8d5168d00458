SELECT site_id, count(*) AS records, sum(${reports/people_of_record})::BIGINT AS people
FROM vaccinations
GROUP BY site_id
