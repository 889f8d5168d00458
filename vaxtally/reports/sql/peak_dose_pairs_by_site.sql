WITH placed AS (
    SELECT site_id, administration_date, first_dose, second_dose,
           row_number() OVER (PARTITION BY site_id
               ORDER BY first_dose DESC NULLS LAST, administration_date NULLS LAST) AS first_place,
           row_number() OVER (PARTITION BY site_id
               ORDER BY second_dose DESC NULLS LAST, administration_date NULLS LAST) AS second_place
    FROM vaccinations
    WHERE site_id IS NOT NULL AND age_range IN ('0-12', '90+')
)
SELECT DISTINCT site_id, administration_date, a.first_dose, b.second_dose,
       a.first_dose::BIGINT + b.second_dose AS total_doses
FROM placed AS a JOIN placed AS b USING (site_id, administration_date)
WHERE a.first_place <= 100 AND b.second_place <= 100
