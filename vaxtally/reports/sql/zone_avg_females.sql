SELECT geo_region, avg_females FROM (${reports/zone_averages})
