-- Demographic rows of both layers whose customer number differs from every known one.
SELECT layer, cid, regexp_replace(cid, '^NAS', '') AS new_cid, bdate, gen
FROM (
    SELECT 'bronze' AS layer, * FROM erp_cust_az12
    UNION ALL SELECT 'silver', * FROM silver_erp_cust_az12
)
WHERE new_cid NOT IN (SELECT cst_key FROM silver_crm_cust_info)
