WITH pairs AS (
    SELECT site_id, age_range, sum(residents)::BIGINT AS residents
    FROM population
    WHERE site_id IS NOT NULL AND residents > 0
    GROUP BY ALL
), doses AS (
    SELECT site_id, age_range, administration_date, first_dose,
           sum(first_dose) OVER (PARTITION BY site_id, age_range ORDER BY administration_date)
               AS so_far
    FROM vaccinations
    WHERE first_dose > 0 AND administration_date IS NOT NULL
)
SELECT site_id, age_range, residents, coalesce(sum(first_dose), 0)::BIGINT AS first_doses,
       min(administration_date) FILTER (4 * so_far >= residents) AS reached_25,
       min(administration_date) FILTER (2 * so_far >= residents) AS reached_50,
       min(administration_date) FILTER (4 * so_far >= 3 * residents) AS reached_75
FROM pairs LEFT JOIN doses USING (site_id, age_range)
GROUP BY site_id, age_range, residents
