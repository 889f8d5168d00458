WITH pairs AS (
    SELECT region, age_range, sum(residents)::BIGINT AS residents
    FROM population
    WHERE region IS NOT NULL AND residents > 0
    GROUP BY ALL
), weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(administration_date))::TIMESTAMP,
                                  max(administration_date)::TIMESTAMP, INTERVAL 7 DAY))::DATE
               AS week_start
    FROM vaccinations
), daily AS (
    SELECT region, age_range, administration_date,
           sum(greatest(first_dose, 0)) AS firsts,
           sum(greatest(second_dose, 0)) AS seconds,
           sum(greatest(additional_booster_dose, 0)) AS boosters
    FROM vaccinations
    GROUP BY ALL
)
SELECT pairs.region, pairs.age_range, week_start, residents,
       coalesce(sum(firsts), 0) / residents AS first_coverage,
       coalesce(sum(seconds), 0) / residents AS second_coverage,
       coalesce(sum(boosters), 0) / residents AS booster_coverage
FROM (SELECT *, unnest((SELECT list(week_start) FROM weeks)) AS week_start FROM pairs) AS pairs
LEFT JOIN daily ON daily.region = pairs.region AND daily.age_range = pairs.age_range
               AND administration_date <= week_start + 6
GROUP BY pairs.region, pairs.age_range, week_start, residents
