-- What each table loses when the listed customers are erased.
WITH ids AS (
    SELECT DISTINCT cst_id AS erased FROM erasure_requests WHERE cst_id IS NOT NULL
),
numbers AS (
    SELECT cst_key FROM crm_cust_info WHERE cst_id IN (FROM ids) AND cst_key IS NOT NULL
    EXCEPT
    SELECT cst_key FROM silver_crm_cust_info WHERE cst_id NOT IN (FROM ids)
),
fates (layer, table_name, is_deleted, is_unlinked, sales) AS (
    SELECT 'bronze', 'crm_cust_info',
        if(cst_id IS NULL, cst_key IN (FROM numbers), cst_id IN (FROM ids)), false, 0
    FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', false, false, 0 FROM crm_prd_info
    UNION ALL SELECT 'bronze', 'crm_sales_details', false, sls_cust_id IN (FROM ids), sls_sales
    FROM crm_sales_details
    UNION ALL SELECT 'bronze', 'erp_cust_az12', regexp_replace(cid, '^NAS', '') IN (FROM numbers), false, 0
    FROM erp_cust_az12
    UNION ALL SELECT 'bronze', 'erp_loc_a101', translate(cid, '-', '') IN (FROM numbers), false, 0
    FROM erp_loc_a101
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', false, false, 0 FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id IN (FROM ids), false, 0 FROM silver_crm_cust_info
    UNION ALL SELECT 'silver', 'crm_prd_info', false, false, 0 FROM silver_crm_prd_info
    UNION ALL SELECT 'silver', 'crm_sales_details', false, sls_cust_id IN (FROM ids), sls_sales
    FROM silver_crm_sales_details
    UNION ALL SELECT 'silver', 'erp_cust_az12', cid IN (FROM numbers), false, 0 FROM silver_erp_cust_az12
    UNION ALL SELECT 'silver', 'erp_loc_a101', cid IN (FROM numbers), false, 0 FROM silver_erp_loc_a101
    UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', false, false, 0 FROM silver_erp_px_cat_g1v2
    UNION ALL SELECT 'gold', 'dim_customers', customer_id IN (FROM ids), false, 0 FROM gold_dim_customers
    UNION ALL SELECT 'gold', 'dim_products', false, false, 0 FROM gold_dim_products
    UNION ALL SELECT 'gold', 'fact_sales', false, customer_id IN (FROM ids), sales_amount FROM star_lines
),
names (layer, table_name) AS (
    SELECT unnest(['bronze', 'silver']), source_table FROM (SELECT DISTINCT source_table FROM source_columns)
    UNION ALL
    SELECT 'gold', unnest(['dim_customers', 'dim_products', 'fact_sales'])
)
SELECT
    layer,
    table_name,
    count(fates.layer) AS rows_before,
    rows_before - count(*) FILTER (is_deleted) AS rows_after,
    count(*) FILTER (is_unlinked) AS rows_unlinked,
    CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
FROM names
LEFT JOIN fates USING (layer, table_name)
GROUP BY layer, table_name
