-- The first type that fits all values under each header position.
WITH cells AS (
    SELECT header.file_path, position, name, lines.fields[position] AS value
    FROM landed_headers AS header
    LEFT JOIN (SELECT * FROM landed_fields WHERE line_no != 1 AND content != '') AS lines
        ON lines.file_path = header.file_path AND len(lines.fields) = width
)
SELECT
    file_path,
    CAST(position AS INTEGER) AS position,
    name AS column_name,
    CASE
        WHEN bool_and(strlen(value) = length(value) AND lower(value) IN ('true', 'false', 'yes', 'no'))
            THEN 'boolean'
        WHEN bool_and(regexp_full_match(value, '-?\d+'))
            AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d'))
            AND count(try_cast(value AS DATE)) = count(value) THEN 'date'
        ELSE 'string'
    END AS data_type,
    count(value) AS value_count
FROM cells
GROUP BY file_path, position, name
