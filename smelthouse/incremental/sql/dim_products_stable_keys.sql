-- The product dimension, paired within each product number with a rebuild from the merged history.
WITH rebuilt (
    product_id, product_number, product_name, category_id, category, subcategory, maintenance,
    product_cost, product_line, start_date
) AS (
    SELECT
        prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt
    FROM (SELECT * FROM merge_product_versions WHERE prd_end_dt IS NULL)
    LEFT JOIN silver_erp_px_cat_g1v2 ON id = cat_id
),
placed AS (
    SELECT product_number, rebuilt AS offered, row_number() OVER (
        ORDER BY start_date, product_number, product_id, product_name, category_id, category,
            subcategory, maintenance, product_cost, product_line
    ) AS place
    FROM rebuilt
),
after_merge AS (
    SELECT *, row_number() OVER (PARTITION BY product_number ORDER BY place) AS turn FROM placed
),
before_merge AS (
    SELECT
        product_key,
        product_number,
        struct_pack(*COLUMNS(* EXCLUDE product_key)) AS issued,
        row_number() OVER (PARTITION BY product_number ORDER BY product_key) AS turn
    FROM gold_dim_products
)
SELECT
    coalesce(
        product_key,
        count(product_key) OVER () + row_number() OVER (PARTITION BY product_key ORDER BY place)
    ) AS product_key,
    unnest(coalesce(offered, issued)),
    CASE
        WHEN issued IS NULL THEN 'new'
        WHEN offered IS NULL THEN 'retired'
        WHEN offered IS DISTINCT FROM issued THEN 'updated'
        ELSE 'kept'
    END AS status
FROM before_merge AS a
FULL JOIN after_merge AS b
    ON a.product_number IS NOT DISTINCT FROM b.product_number AND a.turn = b.turn
