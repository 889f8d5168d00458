WITH kept AS (
    SELECT administration_date, region,
           greatest(first_dose, 0)::BIGINT + greatest(second_dose, 0) AS doses
    FROM vaccinations
    WHERE administration_date IS NOT NULL AND age_range IN ('0-12', '90+')
), dates AS (
    SELECT administration_date, sum(doses)::BIGINT AS total_doses, max(doses) AS peak_doses,
           first(region ORDER BY doses DESC, region NULLS LAST) AS peak_region
    FROM kept
    GROUP BY ALL
)
SELECT administration_date,
       row_number() OVER (ORDER BY total_doses DESC, administration_date)::INT AS place,
       total_doses, peak_doses, peak_region
FROM dates
QUALIFY place <= 100
