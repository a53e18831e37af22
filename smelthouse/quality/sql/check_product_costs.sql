-- Missing and negative costs in both layers.
SELECT *
FROM (
    SELECT 'bronze' AS layer, prd_id, prd_cost FROM crm_prd_info
    UNION ALL SELECT 'silver', prd_id, prd_cost FROM silver_crm_prd_info
)
WHERE coalesce(prd_cost, -1) < 0
