SELECT geo_region, avg_males FROM (${reports/zone_averages})
