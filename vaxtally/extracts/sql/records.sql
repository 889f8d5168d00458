SELECT record_id, site_id, * EXCLUDE (record_id, site_id, reported_at) FROM vaccinations
