SELECT region, dose_kind,
       sum(if(age_range = '0-12', doses, 0))::BIGINT AS age_0_12,
       sum(if(age_range = '12-19', doses, 0))::BIGINT AS age_12_19,
       sum(if(age_range = '20-29', doses, 0))::BIGINT AS age_20_29,
       sum(if(age_range = '30-39', doses, 0))::BIGINT AS age_30_39,
       sum(if(age_range = '40-49', doses, 0))::BIGINT AS age_40_49,
       sum(if(age_range = '50-59', doses, 0))::BIGINT AS age_50_59,
       sum(if(age_range = '60-69', doses, 0))::BIGINT AS age_60_69,
       sum(if(age_range = '70-79', doses, 0))::BIGINT AS age_70_79,
       sum(if(age_range = '80-89', doses, 0))::BIGINT AS age_80_89,
       sum(if(age_range = '90+', doses, 0))::BIGINT AS age_90_plus,
       sum(if(${reports/is_known_age}, 0, doses))::BIGINT AS age_other
FROM (
    SELECT region, age_range,
           unnest(['first_dose', 'second_dose', 'previous_infection', 'additional_booster_dose'])
               AS dose_kind,
           greatest(0, unnest([first_dose, second_dose, previous_infection,
                               additional_booster_dose])) AS doses
    FROM vaccinations
)
GROUP BY region, dose_kind
