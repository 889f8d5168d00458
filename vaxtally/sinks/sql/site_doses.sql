SELECT 'site_first_doses' AS collection, site_id, sum(greatest(first_dose, 0))::BIGINT AS doses
FROM vaccinations
GROUP BY site_id
UNION ALL
SELECT 'site_second_doses', site_id, sum(greatest(second_dose, 0))::BIGINT
FROM vaccinations
GROUP BY site_id
