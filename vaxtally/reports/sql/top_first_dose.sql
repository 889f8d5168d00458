SELECT administration_date, first_dose, region AS region_first_dose
FROM vaccinations
WHERE age_range IN ('0-12', '90+')
ORDER BY first_dose DESC NULLS LAST, administration_date NULLS LAST, region NULLS LAST
LIMIT 100
