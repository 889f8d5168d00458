SELECT istat_regional_code, record_id, vaccinations.region_name,
       region_register.region_name AS registered_name
FROM vaccinations JOIN region_register USING (istat_regional_code)
