SELECT supplier,
       count(DISTINCT istat_regional_code) AS region_count,
       ${reports/adult_totals},
       first(istat_regional_code ORDER BY alike DESC, istat_regional_code NULLS LAST)
           AS most_frequent_istat
FROM (
    SELECT *, count(*) OVER (PARTITION BY supplier, istat_regional_code) AS alike FROM vaccinations
)
WHERE supplier IS NOT NULL
GROUP BY supplier
