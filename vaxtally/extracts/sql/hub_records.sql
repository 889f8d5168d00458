SELECT records.*, site_name
FROM (${extracts/records}) AS records JOIN sites USING (site_id)
WHERE site_type = 'hub'
