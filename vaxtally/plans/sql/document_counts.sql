SELECT names.collection, count(stored.collection) AS documents
FROM (VALUES ('zone_averages'), ('top_first_dose'), ('top_second_dose'), ('top_dose_pairs'),
             ('booster_share'), ('supplier_profile')) AS names(collection)
LEFT JOIN (${plans/report_documents}) AS stored ON names.collection = stored.collection
GROUP BY names.collection
