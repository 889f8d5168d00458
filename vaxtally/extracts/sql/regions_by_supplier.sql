SELECT supplier, count(istat_regional_code) AS region_count
FROM (${extracts/supplier_code_counts})
GROUP BY supplier
