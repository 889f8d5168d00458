WITH seen AS (
    SELECT region, istat_regional_code, region_name, count(*) AS records,
           ${reports/zone_of_name} AS geo_region
    FROM vaccinations
    GROUP BY ALL
), register AS (
    SELECT *, ${reports/zone_of_name} AS register_zone FROM region_register
)
SELECT seen.*, register_zone,
       CASE WHEN register.region IS NULL THEN 'unknown_region'
            WHEN seen.istat_regional_code IS DISTINCT FROM register.istat_regional_code
                THEN 'wrong_code'
            WHEN seen.region_name IS DISTINCT FROM register.region_name THEN 'wrong_name'
            ELSE 'ok' END AS finding
FROM seen LEFT JOIN register ON seen.region = register.region
