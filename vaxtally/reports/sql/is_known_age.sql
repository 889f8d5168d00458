age_range IN ('0-12', '12-19', '20-29', '30-39', '40-49', '50-59', '60-69', '70-79', '80-89', '90+')
