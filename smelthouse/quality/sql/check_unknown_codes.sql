-- The raw codes that are neither blank nor known, counted.
WITH codes (table_name, column_name, code, known) AS (
    SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status, 's|m' FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, 'f|m' FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', 'prd_line', prd_line, 'm|r|s|t' FROM crm_prd_info
    UNION ALL
    SELECT 'erp_cust_az12', 'gen', gen, 'f|female|m|male' FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, 'yes|y|true|t|1|no|n|false|f|0'
    FROM erp_px_cat_g1v2
)
SELECT table_name, column_name, code, count(*) AS row_count
FROM codes
WHERE NOT regexp_full_match(code, '(?i)\p{Zs}*(' || known || ')?\p{Zs}*')
GROUP BY ALL
