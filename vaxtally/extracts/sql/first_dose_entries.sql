SELECT record_id, administration_date, first_dose, region AS region_first_dose FROM vaccinations
