SELECT administration_date, second_dose, region AS region_second_dose
FROM vaccinations
WHERE age_range IN ('0-12', '90+')
ORDER BY second_dose DESC NULLS LAST, administration_date NULLS LAST, region NULLS LAST
LIMIT 100
