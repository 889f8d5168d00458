SELECT booster_above, ${reports/zone_of_name} AS geo_region, age_range,
       count(*) AS records, avg(males) AS avg_males, avg(females) AS avg_females
FROM vaccinations
JOIN (VALUES (0), (1), (5), (10), (50)) AS thresholds(booster_above)
  ON additional_booster_dose > booster_above
GROUP BY ALL
