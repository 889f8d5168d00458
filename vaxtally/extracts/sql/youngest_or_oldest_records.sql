${extracts/records} WHERE age_range IN ('0-12', '90+')
