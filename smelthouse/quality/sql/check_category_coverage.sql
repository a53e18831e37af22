-- Category ids of the ERP and the CRM, counted on both sides.
SELECT
    coalesce(id, cat_id) AS category_id,
    coalesce(listed, 0) AS listed_rows,
    coalesce(versions, 0) AS product_versions,
    coalesce(versions - ended, 0) AS current_products
FROM (SELECT id, count(*) AS listed FROM silver_erp_px_cat_g1v2 GROUP BY ALL)
FULL JOIN (
    SELECT cat_id, count(*) AS versions, count(prd_end_dt) AS ended
    FROM silver_crm_prd_info
    GROUP BY ALL
) ON id = cat_id
WHERE category_id IS NOT NULL
