SELECT * EXCLUDE (site_id, reported_at), ${reports/zone_of_name} AS geo_region
FROM vaccinations
