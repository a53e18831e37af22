-- The raw customer records that are not the first of their id, with the reason.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER latest_first AS place,
        first_value(record) OVER latest_first IS NOT DISTINCT FROM record AS is_copy,
        first_value(cst_create_date) OVER latest_first IS NOT DISTINCT FROM cst_create_date AS is_tie
    FROM crm_cust_info AS record
    WINDOW latest_first AS (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST,
            cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
    )
)
SELECT
    * EXCLUDE (place, is_copy, is_tie),
    CASE
        WHEN cst_id IS NULL THEN 'no_id'
        WHEN is_copy THEN 'copy'
        WHEN is_tie THEN 'tie'
        ELSE 'superseded'
    END AS reason,
    count(*) AS dropped_rows
FROM ranked
WHERE cst_id IS NULL OR place > 1
GROUP BY ALL
