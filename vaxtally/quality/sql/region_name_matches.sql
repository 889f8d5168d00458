WITH seen AS (
    SELECT region_name, ${quality/simplified_name} AS letters, count(*) AS records
    FROM vaccinations
    WHERE region_name IS NOT NULL
    GROUP BY ALL
), register AS (
    SELECT region_name AS proper_name, ${quality/simplified_name} AS proper FROM region_register
)
SELECT region_name, records,
       first(proper_name ORDER BY levenshtein(letters, proper), proper_name) AS matched_name,
       min(levenshtein(letters, proper))::INT AS distance
FROM seen LEFT JOIN register ON levenshtein(letters, proper) <= 2
GROUP BY region_name, records
