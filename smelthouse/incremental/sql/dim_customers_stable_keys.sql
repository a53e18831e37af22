-- The customer dimension, followed by the delivered customers that it lacks.
WITH newcomers AS (
    SELECT DISTINCT ON (cst_id) *
    FROM customer_records
    ANTI JOIN gold_dim_customers ON customer_id = cst_id
    ORDER BY cst_id, cst_create_date DESC NULLS LAST, raw_order
),
merged AS (
    SELECT
        cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate, cst_create_date
    FROM newcomers
    LEFT JOIN silver_erp_cust_az12 AS demographics ON demographics.cid = cst_key
    LEFT JOIN silver_erp_loc_a101 AS locations ON locations.cid = cst_key
)
SELECT *, false AS is_new FROM gold_dim_customers
UNION ALL
SELECT
    (SELECT count(*) FROM gold_dim_customers)
        + row_number() OVER (ORDER BY cst_id, cntry, gender, bdate),
    *,
    true
FROM merged
