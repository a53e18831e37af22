-- Type, rows and nulls of every silver column.
WITH filled AS (
    SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows_in, *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_crm_cust_info) ON * EXCLUDE n)
    UNION ALL
    SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_crm_prd_info) ON * EXCLUDE n)
    UNION ALL
    SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), *
    FROM (
        UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_crm_sales_details)
        ON * EXCLUDE n
    )
    UNION ALL
    SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_erp_cust_az12) ON * EXCLUDE n)
    UNION ALL
    SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_erp_loc_a101) ON * EXCLUDE n)
    UNION ALL
    SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), *
    FROM (
        UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_erp_px_cat_g1v2) ON * EXCLUDE n
    )
)
SELECT
    table_name,
    name AS column_name,
    CASE
        WHEN name = 'maintenance' THEN 'boolean'
        WHEN regexp_matches(name, '(_dt|date)$') THEN 'date'
        WHEN regexp_matches(name, '(cst_id|prd_id|cust_id|cost|sales|quantity|price)$') THEN 'bigint'
        ELSE 'string'
    END AS data_type,
    rows_in,
    n AS rows_out,
    n - value AS null_count
FROM filled
