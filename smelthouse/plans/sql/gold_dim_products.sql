-- One numbered row per current product version and matching category row.
WITH merged (
    product_id, product_number, product_name, category_id, category, subcategory, maintenance,
    product_cost, product_line, start_date
) AS (
    SELECT
        prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt
    FROM (SELECT * FROM silver_crm_prd_info WHERE prd_end_dt IS NULL)
    LEFT JOIN silver_erp_px_cat_g1v2 ON id = cat_id
)
SELECT
    row_number() OVER (
        ORDER BY start_date, product_number, product_id, product_name, category_id, category,
            subcategory, maintenance, product_cost, product_line
    ) AS product_key,
    *
FROM merged
