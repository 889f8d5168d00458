WITH centred AS (
    SELECT *, median(people::DOUBLE) OVER (PARTITION BY site_id) AS median_people
    FROM (${trends/people_by_site_day})
    QUALIFY count(*) OVER (PARTITION BY site_id) >= 10
)
SELECT *, median(abs(people - median_people)) OVER (PARTITION BY site_id) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(people - median_people) > 10 * median_deviation
