SELECT supplier, istat_regional_code, count(*) AS records FROM vaccinations GROUP BY ALL
