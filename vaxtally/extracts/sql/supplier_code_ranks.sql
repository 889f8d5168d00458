SELECT *, rank() OVER (PARTITION BY supplier
                       ORDER BY records DESC, istat_regional_code NULLS LAST)::INT AS place
FROM (${extracts/supplier_code_counts})
