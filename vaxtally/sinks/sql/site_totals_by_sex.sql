SELECT site_id, sum(greatest(males, 0))::BIGINT AS males FROM vaccinations GROUP BY site_id
UNION ALL BY NAME
SELECT site_id, sum(greatest(females, 0))::BIGINT AS females FROM vaccinations GROUP BY site_id
