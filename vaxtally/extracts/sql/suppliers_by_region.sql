SELECT region, ${reports/supplier_list} AS suppliers FROM vaccinations GROUP BY region
