-- Location rows of both layers whose customer number differs from every known one.
SELECT *
FROM (
    SELECT 'bronze' AS layer, translate(cid, '-', '') AS cid, cntry FROM erp_loc_a101
    UNION ALL SELECT 'silver', * FROM silver_erp_loc_a101
)
WHERE cid NOT IN (SELECT cst_key FROM silver_crm_cust_info)
