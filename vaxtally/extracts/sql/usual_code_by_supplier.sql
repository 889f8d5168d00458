SELECT supplier, istat_regional_code, records AS occurrences
FROM (${extracts/supplier_code_ranks})
WHERE place = 1
