-- The data lines of accepted files. `texts` and `numbers` follow the order of the record columns.
WITH bound AS (
    SELECT *, [nullif(fields[list_position(header, name)], '')
               FOR name IN ${sources/record_column_names}] AS texts
    FROM (${sources/file_lines})
    WHERE line_number > 1 AND line <> ''
      AND list_sort([name FOR name IN header
                     IF list_contains(${sources/record_column_names}, name)])
          = list_sort(${sources/record_column_names})
)
SELECT *,
       [if(regexp_full_match(text, '-?[0-9]+'), try_cast(text AS INT), NULL) FOR text IN texts]
           AS numbers,
       if(regexp_full_match(texts[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND texts[1] >= '0001',
          try_cast(texts[1] AS DATE), NULL) AS administration_date
FROM bound
