SELECT site_id, date_trunc('week', administration_date)::DATE AS week_start, supplier,
       count(*) AS records
FROM vaccinations
WHERE site_id IS NOT NULL AND supplier IS NOT NULL AND administration_date IS NOT NULL
GROUP BY ALL
