-- Each day holds a range of dose numbers. First and second doses match where ranges overlap.
WITH daily AS (
    SELECT region, age_range, administration_date AS day,
           sum(greatest(first_dose, 0)) AS firsts, sum(greatest(second_dose, 0)) AS seconds
    FROM vaccinations
    WHERE region IS NOT NULL AND age_range IS NOT NULL AND administration_date IS NOT NULL
    GROUP BY ALL
), ranges AS (
    SELECT *, sum(firsts) OVER so_far AS last_first, sum(seconds) OVER so_far AS last_second
    FROM daily
    WINDOW so_far AS (PARTITION BY region, age_range ORDER BY day)
), matches AS (
    SELECT region, age_range, b.day - a.day AS wait,
           least(a.last_first, b.last_second)
           - greatest(a.last_first - a.firsts, b.last_second - b.seconds) AS doses
    FROM ranges AS a JOIN ranges AS b USING (region, age_range)
    WHERE doses > 0
)
SELECT region, age_range,
       coalesce(sum(doses), 0)::BIGINT AS matched_doses,
       sum(doses * wait) / sum(doses) AS mean_wait_days,
       coalesce(sum(doses) FILTER (wait > 42), 0)::BIGINT AS waited_over_42_days,
       (all_firsts - matched_doses)::BIGINT AS still_waiting
FROM (SELECT region, age_range, sum(firsts) AS all_firsts FROM daily GROUP BY ALL) AS totals
LEFT JOIN matches USING (region, age_range)
GROUP BY region, age_range, all_firsts
