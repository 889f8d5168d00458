SELECT site_id,
       CASE WHEN count(sites.site_id) = 0 THEN 'unregistered'
            WHEN count(record_id) = 0 THEN 'silent'
            ELSE 'reporting' END AS finding,
       count(record_id) AS records,
       count(*) FILTER (administration_date < opened_on) AS before_opening,
       count(*) FILTER (administration_date > closed_on) AS after_closing,
       count(*) FILTER (vaccinations.region <> sites.region) AS other_region
FROM vaccinations FULL JOIN sites USING (site_id)
WHERE site_id IS NOT NULL
GROUP BY 1
