${extracts/records} WHERE age_range IN ('12-19', '20-29')
