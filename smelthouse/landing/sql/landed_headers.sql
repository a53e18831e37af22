-- One row per position in each readable header.
SELECT
    *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name
FROM (
    SELECT
        file_path,
        source_table,
        len(fields) AS width,
        generate_subscripts(fields, 1) AS position,
        unnest(fields) AS name
    FROM landed_fields
    WHERE line_no = 1 AND content != ''
)
