SELECT region, count(*) AS records,
       min(administration_date) AS first_day, max(administration_date) AS last_day
FROM vaccinations
GROUP BY region
