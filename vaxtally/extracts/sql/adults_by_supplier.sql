SELECT supplier, count(*) AS records, ${reports/adult_totals} FROM vaccinations GROUP BY supplier
