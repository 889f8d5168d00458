WITH kept AS (
    SELECT region, administration_date, ${reports/people_of_record} AS people,
           (reported_at AT TIME ZONE 'UTC')::DATE AS reported_on,
           reported_on - administration_date AS lag_days
    FROM vaccinations
    WHERE region IS NOT NULL AND lag_days <= 28 AND reported_on <= DATE '2021-12-31'
), recent AS (
    SELECT region, administration_date, sum(people)::BIGINT AS known_people
    FROM kept
    WHERE administration_date BETWEEN DATE '2021-12-04' AND DATE '2021-12-31'
    GROUP BY ALL
), settled AS (
    SELECT region, lag_days, people FROM kept WHERE administration_date <= DATE '2021-12-03'
)
SELECT region, administration_date, known_people,
       sum(if(lag_days <= DATE '2021-12-31' - administration_date, people, 0))
           / nullif(sum(people), 0) AS completeness,
       known_people / nullif(completeness, 0) AS estimated_people
FROM recent LEFT JOIN settled USING (region)
GROUP BY region, administration_date, known_people
