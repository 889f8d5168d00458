WITH monthly AS (
    SELECT region, date_trunc('month', administration_date)::DATE AS month_start, supplier,
           sum(${reports/people_of_record})::BIGINT AS people
    FROM vaccinations
    WHERE region IS NOT NULL AND supplier IS NOT NULL AND administration_date IS NOT NULL
      AND ${reports/people_of_record} > 0
    GROUP BY ALL
), shares AS (
    SELECT *, people / sum(people) OVER (PARTITION BY region, month_start) AS share FROM monthly
)
SELECT *, (
    SELECT sum(if(earlier.supplier = shares.supplier, earlier.share, 0))
    FROM shares AS earlier
    WHERE earlier.region = shares.region
      AND earlier.month_start = shares.month_start - INTERVAL 1 MONTH
) AS previous_share
FROM shares
