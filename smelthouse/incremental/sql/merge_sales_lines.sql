-- The last delivered lines, and the lines of the full extract that none of them replaces.
SELECT * FROM last_delivered_lines
UNION ALL BY NAME
SELECT * FROM silver_crm_sales_details ANTI JOIN last_delivered_lines USING (sls_ord_num, sls_prd_key)
