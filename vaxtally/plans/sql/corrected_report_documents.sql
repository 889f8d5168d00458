WITH standing AS (${records/current_records}), matches AS (
    WITH vaccinations AS (SELECT * FROM standing)
    SELECT * FROM (${quality/region_name_matches})
)
SELECT * FROM (
    WITH vaccinations AS MATERIALIZED (
        SELECT standing.* REPLACE (coalesce(matched_name, region_name) AS region_name)
        FROM standing LEFT JOIN matches USING (region_name)
    )
    SELECT * FROM (${plans/report_documents})
)
