WITH vaccinations AS MATERIALIZED (${sources/delivered_records})
SELECT * FROM (${plans/report_documents})
