SELECT region, len(used.suppliers) AS suppliers
FROM (${extracts/suppliers_by_region}) AS used
WHERE len(used.suppliers) > 1
