-- Order lines of both layers whose customer differs from every known one.
SELECT * FROM sales_of_both_layers WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_crm_cust_info)
