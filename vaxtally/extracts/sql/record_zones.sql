SELECT record_id, region_name, ${reports/zone_of_name} AS geo_region FROM vaccinations
