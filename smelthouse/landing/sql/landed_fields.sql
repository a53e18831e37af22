-- Every delivered line with its fields, which are null if the line is ill-quoted.
WITH contents AS (
    SELECT
        *,
        split_part(file_path, '/', 1) AS source_table,
        regexp_replace(
            if(line_no = 1, regexp_replace(line_text, '^\x{feff}', ''), line_text), '\r$', ''
        ) AS content
    FROM landing_lines
)
SELECT
    *,
    CASE WHEN regexp_full_match(',' || content, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
        regexp_extract_all(',' || content, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) END AS fields
FROM contents
