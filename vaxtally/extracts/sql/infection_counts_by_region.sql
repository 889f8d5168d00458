SELECT region_name,
       count(*) FILTER (previous_infection > 0) AS infected_records,
       count(*) FILTER (previous_infection > 0 AND additional_booster_dose > 0) AS boosted_records
FROM vaccinations
GROUP BY region_name
