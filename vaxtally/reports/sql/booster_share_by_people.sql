SELECT region_name, age_range,
       sum(previous_infection)::BIGINT AS infected_people,
       sum(if(additional_booster_dose > 0, previous_infection, 0))::BIGINT AS in_boosted_records,
       in_boosted_records / infected_people * 100 AS percentage
FROM (${reports/records_with_choice_of_suppliers})
WHERE previous_infection > 0
GROUP BY region_name, age_range
