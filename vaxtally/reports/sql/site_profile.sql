SELECT site_id, site_name, site_type,
       ${reports/supplier_list} AS suppliers,
       first(supplier ORDER BY alike DESC, supplier NULLS LAST) AS most_frequent_supplier,
       ${reports/adult_totals},
       ${reports/boosted_percentage} AS booster_percentage
FROM (SELECT *, count(*) OVER (PARTITION BY site_id, supplier) AS alike FROM vaccinations) AS v
LEFT JOIN sites USING (site_id)
WHERE site_id IS NOT NULL
GROUP BY site_id, site_name, site_type
