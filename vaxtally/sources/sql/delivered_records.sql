SELECT file_id, line_number, administration_date,
       texts[2] AS supplier, texts[3] AS region, texts[4] AS age_range,
       numbers[5] AS males, numbers[6] AS females,
       numbers[7] AS first_dose, numbers[8] AS second_dose,
       numbers[9] AS previous_infection, numbers[10] AS additional_booster_dose,
       numbers[11] AS istat_regional_code, texts[12] AS region_name
FROM (${sources/accepted_lines})
