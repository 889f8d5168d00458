SELECT DISTINCT *
FROM (${reports/top_first_dose}) AS firsts
JOIN (${reports/top_second_dose}) AS seconds USING (administration_date)
