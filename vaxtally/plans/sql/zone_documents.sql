(${reports/zone_avg_males}) UNION ALL BY NAME (${reports/zone_avg_females})
