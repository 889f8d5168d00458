SELECT site_id, administration_date, sum(${reports/people_of_record})::BIGINT AS people
FROM vaccinations
WHERE site_id IS NOT NULL AND administration_date IS NOT NULL
GROUP BY ALL
