-- Versions that end before they start, in both layers.
SELECT *
FROM (
    SELECT 'bronze' AS layer, prd_id, prd_start_dt, prd_end_dt FROM crm_prd_info
    UNION ALL SELECT 'silver', prd_id, prd_start_dt, prd_end_dt FROM silver_crm_prd_info
)
WHERE prd_end_dt < prd_start_dt
