100 * avg(coalesce(additional_booster_dose > 0, false)::INT) FILTER (previous_infection > 0)
