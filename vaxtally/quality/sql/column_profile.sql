WITH cells AS (
    SELECT unnest(${sources/record_column_names}) AS column_name,
           unnest([administration_date::TEXT, supplier, region, age_range, males::TEXT,
                   females::TEXT, first_dose::TEXT, second_dose::TEXT, previous_infection::TEXT,
                   additional_booster_dose::TEXT, istat_regional_code::TEXT, region_name]) AS text,
           unnest([NULL, NULL, NULL, NULL, males, females, first_dose, second_dose,
                   previous_infection, additional_booster_dose, istat_regional_code, NULL])
               AS number
    FROM vaccinations
), counts AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
       count(text) AS distinct_values,
       any_value(text ORDER BY number, text) AS min_value,
       any_value(text ORDER BY number DESC, text DESC) AS max_value,
       any_value(text ORDER BY n DESC, number, text) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_rows
FROM (SELECT unnest(${sources/record_column_names}) AS column_name) AS names
LEFT JOIN counts USING (column_name)
GROUP BY column_name
