WITH headers AS (
    SELECT file_id, header, ${sources/record_column_names} AS required,
           count(*) FILTER (line_number > 1 AND line <> '') AS data_lines
    FROM (${sources/file_lines})
    GROUP BY file_id, header
), faults AS (
    SELECT file_id,
           list_sort([name FOR name IN required IF NOT list_contains(header, name)])
               AS missing_columns,
           list_sort([name FOR name IN required IF len([h FOR h IN header IF h = name]) > 1])
               AS repeated_columns,
           list_sort(list_distinct([h FOR h IN header
                                    IF h <> '' AND NOT list_contains(required, h)]))
               AS extra_columns,
           data_lines
    FROM headers
)
SELECT file_id, len(missing_columns) + len(repeated_columns) = 0 AS accepted,
       missing_columns, repeated_columns, extra_columns, data_lines,
       nullif(min(file_id) OVER (PARTITION BY coalesce(content, '')), file_id) AS copy_of
FROM faults JOIN vaccination_files USING (file_id)
