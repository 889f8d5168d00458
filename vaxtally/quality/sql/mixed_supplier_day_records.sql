SELECT record_id, site_id, administration_date, supplier, age_range, males, females
FROM vaccinations
WHERE site_id IS NOT NULL AND administration_date IS NOT NULL
QUALIFY count(DISTINCT supplier) OVER (PARTITION BY site_id, administration_date) > 1
