SELECT site_id, administration_date + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - administration_date - 1)::INT AS missing_days
FROM (
    SELECT *, lead(administration_date) OVER (PARTITION BY site_id ORDER BY administration_date)
              AS next_day
    FROM (${trends/people_by_site_day})
)
WHERE missing_days >= 14
