WITH leaders AS (
    SELECT site_id, week_start, first(supplier ORDER BY records DESC, supplier) AS supplier
    FROM (${trends/weekly_supplier_use})
    GROUP BY site_id, week_start
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY week_start)
              - row_number() OVER (PARTITION BY site_id, supplier ORDER BY week_start) AS run
    FROM leaders
), spells AS (
    SELECT site_id, min(week_start) AS first_week, max(week_start) AS last_week,
           count(*)::INT AS active_weeks, supplier
    FROM runs
    GROUP BY site_id, supplier, run
)
SELECT *, lag(supplier) OVER (PARTITION BY site_id ORDER BY first_week) AS previous_supplier
FROM spells
