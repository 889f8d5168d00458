WITH checked AS (
    SELECT *, list_sort([
        (${sources/record_column_names})[i] FOR i IN [1, 5, 6, 7, 8, 9, 10, 11]
        IF texts[i] IS NOT NULL AND if(i = 1, administration_date IS NULL, numbers[i] IS NULL)
    ]) AS unreadable
    FROM (${sources/accepted_lines})
)
SELECT file_id, line_number, line AS raw_line,
       CASE WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN len(unreadable) > 0 THEN 'unreadable' END AS reason,
       if(reason = 'unreadable', unreadable, []) AS bad_columns
FROM checked
WHERE reason IS NOT NULL
