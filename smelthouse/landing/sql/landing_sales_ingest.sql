-- The accepted lines of the sales files, typed.
SELECT
    file_path,
    line_no,
    value_of['sls_ord_num'] AS sls_ord_num,
    value_of['sls_prd_key'] AS sls_prd_key,
    CAST(value_of['sls_cust_id'] AS BIGINT) AS sls_cust_id,
    CAST(value_of['sls_order_dt'] AS BIGINT) AS sls_order_dt,
    CAST(value_of['sls_ship_dt'] AS BIGINT) AS sls_ship_dt,
    CAST(value_of['sls_due_dt'] AS BIGINT) AS sls_due_dt,
    CAST(value_of['sls_sales'] AS BIGINT) AS sls_sales,
    CAST(value_of['sls_quantity'] AS BIGINT) AS sls_quantity,
    CAST(value_of['sls_price'] AS BIGINT) AS sls_price
FROM landed_verdicts
WHERE file_path ^@ 'crm_sales_details/' AND reason IS NULL AND NOT is_empty
