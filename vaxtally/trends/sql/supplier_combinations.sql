WITH RECURSIVE baskets AS (
    SELECT items, count(*) AS times
    FROM (
        SELECT list(supplier ORDER BY supplier) AS items
        FROM (${trends/weekly_supplier_use})
        GROUP BY site_id, week_start
    )
    GROUP BY items
), subsets(items, times, suppliers) AS (
    SELECT items, times, [unnest(items)] FROM baskets
    UNION ALL
    SELECT items, times, list_append(suppliers, unnest([s FOR s IN items IF s > suppliers[-1]]))
    FROM subsets
)
SELECT suppliers, sum(times)::BIGINT AS site_weeks,
       sum(times) / (SELECT sum(times) FROM baskets) AS support
FROM subsets
WHERE len(suppliers) > 1
GROUP BY suppliers
HAVING sum(times) * 1000 >= (SELECT sum(times) FROM baskets)
