SELECT record_id, administration_date, region, first_dose, second_dose
FROM vaccinations
ORDER BY first_dose::BIGINT + second_dose DESC NULLS LAST, record_id
