age_range IN ('30-39', '40-49', '50-59', '60-69', '80-89')
