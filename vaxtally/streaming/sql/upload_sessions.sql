WITH marked AS (
    SELECT *, epoch_us(reported_at) - lag(epoch_us(reported_at))
              OVER (PARTITION BY site_id ORDER BY reported_at) > 1800 * 1000000 AS opens
    FROM vaccinations
    WHERE site_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY reported_at) AS number
    FROM marked
)
SELECT site_id, min(reported_at) AS session_start, max(reported_at) AS session_end,
       count(*) AS records,
       min(administration_date) AS oldest_date, max(administration_date) AS newest_date
FROM numbered
GROUP BY site_id, number
