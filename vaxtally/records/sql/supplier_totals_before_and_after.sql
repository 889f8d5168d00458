WITH marked AS (
    SELECT supplier, istat_regional_code,
           revision_id IS NULL AS was_counted,
           valid_to IS NULL AND NOT deleted AS is_counted,
           if(${reports/is_adult}, ${reports/people_of_record}, 0) AS adults
    FROM (${records/versions})
)
SELECT supplier, istat_regional_code,
       count(*) FILTER (was_counted) AS records_before,
       count(*) FILTER (is_counted) AS records_after,
       sum(if(was_counted, adults, 0))::BIGINT AS adults_before,
       sum(if(is_counted, adults, 0))::BIGINT AS adults_after
FROM marked
WHERE was_counted OR is_counted
GROUP BY supplier, istat_regional_code
