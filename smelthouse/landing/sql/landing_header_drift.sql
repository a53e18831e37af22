-- Expected and found names of each file, matched and ranked.
WITH expected AS (
    SELECT file_path, column_name, place
    FROM (SELECT DISTINCT file_path, source_table FROM landed_fields)
    JOIN source_columns USING (source_table)
),
found AS (
    SELECT file_path, column_name, min(position) AS position
    FROM landed_headers
    WHERE column_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_path,
    column_name,
    CASE
        WHEN position IS NULL THEN 'missing'
        WHEN place IS NULL THEN 'unexpected'
        WHEN rank() OVER (shared ORDER BY place) != rank() OVER (shared ORDER BY position)
            THEN 'moved'
    END AS change
FROM expected
FULL JOIN found USING (file_path, column_name)
WINDOW shared AS (PARTITION BY file_path, place + position IS NULL)
QUALIFY change IS NOT NULL
