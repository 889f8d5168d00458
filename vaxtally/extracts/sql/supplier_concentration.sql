SELECT supplier, records, occurrences AS in_top_region, occurrences / records AS top_share,
       2 * occurrences > records AS mostly_one_region
FROM (${extracts/adults_by_supplier}) AS totals
JOIN (${extracts/usual_code_by_supplier}) AS usual USING (supplier)
