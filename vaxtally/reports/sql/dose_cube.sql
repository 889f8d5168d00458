SELECT grouping(geo_region, supplier, age_range, month_start)::INT AS summed_over,
       geo_region, supplier, age_range, month_start,
       count(*) AS records,
       sum(greatest(males, 0))::BIGINT AS males,
       sum(greatest(females, 0))::BIGINT AS females,
       sum(greatest(first_dose, 0))::BIGINT AS first_dose,
       sum(greatest(second_dose, 0))::BIGINT AS second_dose,
       sum(greatest(previous_infection, 0))::BIGINT AS previous_infection,
       sum(greatest(additional_booster_dose, 0))::BIGINT AS additional_booster_dose
FROM (
    SELECT *, ${reports/zone_of_name} AS geo_region,
           date_trunc('month', administration_date)::DATE AS month_start
    FROM vaccinations
)
GROUP BY CUBE (geo_region, supplier, age_range, month_start)
HAVING count(*) > 0
