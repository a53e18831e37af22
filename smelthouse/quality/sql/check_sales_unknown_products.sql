-- Order lines of both layers whose product differs from every known one.
SELECT * FROM sales_of_both_layers WHERE sls_prd_key NOT IN (SELECT prd_key FROM silver_crm_prd_info)
