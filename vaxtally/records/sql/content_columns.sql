administration_date, supplier, region, age_range, males, females, first_dose, second_dose,
previous_infection, additional_booster_dose, istat_regional_code, region_name, site_id
