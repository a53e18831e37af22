-- Null and repeated customer and product ids in both layers.
WITH ids (layer, table_name, id) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id FROM crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id FROM silver_crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_id FROM silver_crm_prd_info
)
SELECT *, count(*) AS row_count FROM ids GROUP BY ALL HAVING count(id) != 1
