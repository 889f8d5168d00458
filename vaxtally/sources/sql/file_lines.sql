-- Every line of every delivered file, with its fields and those of the file's header.
WITH files AS (
    SELECT file_id,
           string_split_regex(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r?\n')
               AS lines
    FROM vaccination_files
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_number, unnest(lines) AS line
    FROM files
), split AS (
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\1')
               FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM numbered
)
SELECT split.*, first_line.line AS header_line, first_line.fields AS header_as_written,
       [lower(name) FOR name IN first_line.fields] AS header
FROM split JOIN split AS first_line USING (file_id)
WHERE first_line.line_number = 1
