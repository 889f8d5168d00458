SELECT supplier, age_range, count(*) AS records, count(DISTINCT region) AS regions,
       count(*) FILTER (additional_booster_dose > 0) AS boosted_records
FROM vaccinations
WHERE greatest(first_dose, second_dose) > 0
GROUP BY supplier, age_range
HAVING min(region) <> max(region)
