-- Each order line with the best of the product versions that cover its order date.
SELECT DISTINCT ON (line)
    sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, cat_id, prd_cost,
    sls_sales - sls_quantity * prd_cost AS margin
FROM (SELECT *, row_number() OVER () AS line FROM silver_crm_sales_details)
LEFT JOIN silver_crm_prd_info
    ON prd_key = sls_prd_key
    AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
ORDER BY line, prd_start_dt DESC, prd_id, cat_id, prd_cost
