-- One record per customer and day, reduced to the days on which something changed.
WITH daily AS (
    SELECT DISTINCT ON (cst_id, cst_create_date)
        *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM customer_records
    WHERE cst_create_date IS NOT NULL
    ORDER BY cst_id, cst_create_date, dwh_load_date DESC NULLS LAST, raw_order
),
changes AS (
    SELECT *
    FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT
    cst_id,
    CAST(row_number() OVER by_date AS INTEGER) AS version,
    cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
    cst_create_date AS valid_from,
    lead(cst_create_date - 1) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY cst_id ORDER BY cst_create_date)
