WITH totals AS (
    SELECT supplier, istat_regional_code, count(*) AS records,
           sum(greatest(males, 0))::BIGINT AS total_males,
           sum(greatest(females, 0))::BIGINT AS total_females
    FROM vaccinations
    WHERE supplier IS NOT NULL AND (${reports/is_adult} OR age_range = '70-79')
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY supplier
           ORDER BY total_males + total_females DESC, istat_regional_code NULLS LAST)::INT AS place,
       row_number() OVER (PARTITION BY supplier
           ORDER BY records DESC, istat_regional_code NULLS LAST)::INT AS place_by_records
FROM totals
