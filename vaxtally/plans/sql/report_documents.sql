SELECT 'zone_averages' AS collection, * FROM (${plans/zone_documents})
UNION ALL BY NAME SELECT 'top_first_dose' AS collection, * FROM (${reports/top_first_dose})
UNION ALL BY NAME SELECT 'top_second_dose' AS collection, * FROM (${reports/top_second_dose})
UNION ALL BY NAME SELECT 'top_dose_pairs' AS collection, * FROM (${reports/top_dose_pairs})
UNION ALL BY NAME SELECT 'booster_share' AS collection, * FROM (${reports/booster_share})
UNION ALL BY NAME SELECT 'supplier_profile' AS collection, * FROM (${reports/supplier_profile})
