-- Raw and cleaned order lines, the latter with their dates written back as numbers.
SELECT 'bronze' AS layer, * FROM crm_sales_details
UNION ALL
SELECT 'silver', * REPLACE (
    CAST(strftime(sls_order_dt, '%Y%m%d') AS BIGINT) AS sls_order_dt,
    CAST(strftime(sls_ship_dt, '%Y%m%d') AS BIGINT) AS sls_ship_dt,
    CAST(strftime(sls_due_dt, '%Y%m%d') AS BIGINT) AS sls_due_dt
)
FROM silver_crm_sales_details
