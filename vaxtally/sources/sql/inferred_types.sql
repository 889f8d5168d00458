WITH places AS (
    SELECT *, generate_subscripts(header, 1)::INT AS column_number
    FROM (${sources/file_lines})
    WHERE header_line <> ''
), cells AS (
    SELECT file_id, column_number, header_as_written[column_number] AS column_name,
           if(line_number > 1, nullif(fields[column_number], ''), NULL) AS text,
           if(regexp_full_match(text, '-?[0-9]+'), text, NULL) AS whole,
           if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001', text, NULL)
               AS day
    FROM places
)
SELECT file_id, column_number, column_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(whole AS INT)) THEN 'int'
           WHEN count(try_cast(whole AS BIGINT)) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
           WHEN count(try_cast(day AS DATE)) THEN 'date'
           ELSE 'string'
       END AS inferred_type
FROM cells
GROUP BY file_id, column_number, column_name
