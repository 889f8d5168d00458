SELECT record_id, site_id, [problem FOR problem IN [
    if(administration_date IS NULL OR supplier || region || age_range || region_name IS NULL
       OR males::BIGINT + females + first_dose + second_dose + previous_infection
          + additional_booster_dose + istat_regional_code IS NULL, 'missing_value', NULL),
    if(males < 0 OR females < 0 OR first_dose < 0 OR second_dose < 0 OR previous_infection < 0
       OR additional_booster_dose < 0, 'negative_count', NULL),
    if(males::BIGINT + females
       <> first_dose::BIGINT + second_dose + previous_infection + additional_booster_dose,
       'unbalanced', NULL),
    if(NOT ${reports/is_known_age}, 'unknown_age', NULL),
    if(region || istat_regional_code || region_name IS NOT NULL AND registered IS NULL,
       'unknown_region', NULL),
    if((reported_at AT TIME ZONE 'UTC')::DATE < administration_date, 'reported_early', NULL)
] IF problem IS NOT NULL] AS problems
FROM (${records/distinct_rows}) AS records
LEFT JOIN (SELECT *, true AS registered FROM region_register) AS register
    USING (region, istat_regional_code, region_name)
WHERE len(problems) > 0
