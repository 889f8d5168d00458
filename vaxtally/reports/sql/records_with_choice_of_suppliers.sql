SELECT *
FROM vaccinations
WHERE region IS NOT NULL
QUALIFY min(supplier) OVER (PARTITION BY region) <> max(supplier) OVER (PARTITION BY region)
