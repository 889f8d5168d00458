${extracts/records} SEMI JOIN (${extracts/multi_supplier_regions}) AS regions USING (region)
