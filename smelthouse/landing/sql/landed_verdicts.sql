-- Every line after line 1, with its values by column name and the reason for rejecting it, if any.
WITH matched AS (
    SELECT file_path, width, column_name, data_type, min(position) AS position
    FROM landed_headers
    JOIN source_columns USING (source_table, column_name)
    GROUP BY ALL
),
cells AS (
    SELECT *, fields[position] AS value
    FROM landed_fields
    LEFT JOIN matched USING (file_path)
    WHERE line_no != 1
)
SELECT
    file_path,
    line_no,
    line_text,
    source_table,
    content = '' AS is_empty,
    map_from_entries(list((column_name, value)) FILTER (column_name IS NOT NULL)) AS value_of,
    CASE
        WHEN content = '' THEN NULL
        WHEN width IS NULL THEN 'header'
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) != width THEN 'field_count'
        WHEN bool_or(value IS NOT NULL AND CASE data_type
            WHEN 'bigint' THEN
                NOT regexp_full_match(value, '-?\d+') OR try_cast(value AS BIGINT) IS NULL
            WHEN 'date' THEN
                NOT regexp_full_match(value, '\d{4}-\d\d-\d\d') OR try_cast(value AS DATE) IS NULL
        END) THEN 'type'
    END AS reason
FROM cells
GROUP BY file_path, line_no, line_text, source_table, content, fields, width
