SELECT ${reports/zone_of_name} AS geo_region,
       count(*) AS records, avg(males) AS avg_males, avg(females) AS avg_females
FROM vaccinations
WHERE age_range IN ('12-19', '20-29') AND additional_booster_dose > 1
GROUP BY ALL
