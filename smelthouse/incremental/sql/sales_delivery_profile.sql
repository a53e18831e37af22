-- Each delivered row by its place among the rows of its line and among its own copies.
WITH all_rows AS (
    SELECT * FROM crm_sales_details
    UNION ALL BY NAME
    SELECT * FROM crm_sales_delta
),
copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
            sls_sales, sls_quantity, sls_price
        ORDER BY dwh_load_date NULLS FIRST
    ) AS copy_number
    FROM all_rows
),
kinds AS (
    SELECT dwh_load_date, CASE
        WHEN sls_ord_num IS NULL OR sls_prd_key IS NULL THEN 'keyless'
        WHEN copy_number > 1 THEN 'resent'
        WHEN 1 = row_number() OVER (
            PARTITION BY sls_ord_num, sls_prd_key ORDER BY dwh_load_date NULLS FIRST, copy_number
        ) THEN 'new'
        ELSE 'correction'
    END AS kind
    FROM copies
)
SELECT
    CAST(dwh_load_date AS DATE) AS load_day,
    count(*) AS row_count,
    count(*) FILTER (kind = 'keyless') AS keyless_rows,
    count(*) FILTER (kind = 'new') AS new_lines,
    count(*) FILTER (kind = 'correction') AS corrections,
    count(*) FILTER (kind = 'resent') AS resent_rows
FROM kinds
WHERE dwh_load_date IS NOT NULL
GROUP BY ALL
