SELECT row_number() OVER (ORDER BY total_doses DESC NULLS LAST, record_id) AS place, *
FROM (
    SELECT record_id, administration_date, region, first_dose::BIGINT + second_dose AS total_doses
    FROM vaccinations
)
