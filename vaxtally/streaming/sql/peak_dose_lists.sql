WITH entries(dose_kind, administration_date, doses, region) AS (
    SELECT 'first_dose', * FROM (${reports/top_first_dose})
    UNION ALL
    SELECT 'second_dose', * FROM (${reports/top_second_dose})
)
SELECT dose_kind,
       row_number() OVER (PARTITION BY dose_kind
           ORDER BY doses DESC NULLS LAST, administration_date NULLS LAST, region NULLS LAST)::INT
           AS place,
       administration_date, doses, region
FROM entries
