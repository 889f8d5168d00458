-- Walks backwards from the final sites, which never reaches a loop.
WITH RECURSIVE reached(site_id, final_site_id, hops) AS (
    SELECT site_id, site_id, 0
    FROM sites
    WHERE successor_id IS NULL OR successor_id NOT IN (SELECT site_id FROM sites)
    UNION ALL
    SELECT sites.site_id, final_site_id, hops + 1
    FROM sites JOIN reached ON sites.successor_id = reached.site_id
), own AS (
    SELECT site_id, sum(${reports/people_of_record})::BIGINT AS own_people
    FROM sites LEFT JOIN vaccinations USING (site_id)
    GROUP BY site_id
)
SELECT site_id, final_site_id, hops, own_people,
       CASE WHEN final_site_id IS NOT NULL
            THEN sum(own_people) OVER (PARTITION BY final_site_id) END::BIGINT AS group_people
FROM own LEFT JOIN reached USING (site_id)
