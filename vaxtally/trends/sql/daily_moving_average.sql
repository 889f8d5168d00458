WITH active AS (${trends/people_by_site_day}), calendar AS (
    SELECT site_id,
           min(administration_date)
           + unnest(range(max(administration_date) - min(administration_date) + 1))::INT
               AS administration_date
    FROM active
    GROUP BY site_id
), filled AS (
    SELECT site_id, administration_date, coalesce(people, 0) AS people
    FROM calendar LEFT JOIN active USING (site_id, administration_date)
)
SELECT *,
       if(row_number() OVER in_turn >= 7, sum(people) OVER (in_turn ROWS 6 PRECEDING) / 7, NULL)
           AS mean_7_days,
       lag(people, 7) OVER in_turn AS people_week_before,
       sum(people) OVER in_turn::BIGINT AS people_to_date
FROM filled
WINDOW in_turn AS (PARTITION BY site_id ORDER BY administration_date)
