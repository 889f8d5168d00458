SELECT region, administration_date,
       row_number() OVER (PARTITION BY region, administration_date
                          ORDER BY first_dose DESC, record_id)::INT AS place,
       record_id, site_id, age_range, first_dose
FROM (SELECT DISTINCT * FROM vaccinations)
WHERE region IS NOT NULL AND administration_date IS NOT NULL AND first_dose IS NOT NULL
QUALIFY place <= 3
