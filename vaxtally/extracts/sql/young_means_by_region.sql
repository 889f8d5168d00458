SELECT region_name, avg(males) FILTER (covered) AS avg_males,
       avg(females) FILTER (covered) AS avg_females
FROM (
    SELECT *, age_range IN ('12-19', '20-29') AND additional_booster_dose > 1 AS covered
    FROM vaccinations
)
GROUP BY region_name
