WITH sorted AS (
    SELECT region, date_trunc('month', administration_date)::DATE AS month_start,
           count(*) AS records,
           list_sort(list(
               floor((epoch_us(reported_at) - epoch_us(administration_date)) / 1e6)::BIGINT
           )) AS delays
    FROM (${records/distinct_rows})
    WHERE administration_date IS NOT NULL
    GROUP BY ALL
)
SELECT region, month_start, records,
       delays[(records * 50 + 99) // 100] AS p50_seconds,
       delays[(records * 90 + 99) // 100] AS p90_seconds,
       delays[(records * 99 + 99) // 100] AS p99_seconds,
       delays[records] AS max_seconds
FROM sorted
