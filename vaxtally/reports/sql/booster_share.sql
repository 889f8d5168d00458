SELECT region_name,
       ${reports/boosted_percentage} AS percentage,
       ${reports/supplier_list} AS suppliers
FROM (${reports/records_with_choice_of_suppliers})
GROUP BY region_name
