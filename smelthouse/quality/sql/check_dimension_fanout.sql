-- Business keys with several dimension rows, and the sales that they multiply.
WITH business_keys (dimension, business_key) AS (
    SELECT 'dim_customers', CAST(customer_id AS TEXT) FROM gold_dim_customers
    UNION ALL SELECT 'dim_products', product_number FROM gold_dim_products
),
repeated AS (
    SELECT *, count(business_key) AS dimension_rows
    FROM business_keys
    GROUP BY ALL
    HAVING dimension_rows > 1
),
uses (dimension, business_key, amount) AS (
    SELECT 'dim_customers', CAST(sls_cust_id AS TEXT), sls_sales FROM silver_crm_sales_details
    UNION ALL SELECT 'dim_products', sls_prd_key, sls_sales FROM silver_crm_sales_details
)
SELECT
    repeated.*,
    count(uses.business_key) AS sales_lines,
    CAST(coalesce(sum(amount * (dimension_rows - 1)), 0) AS BIGINT) AS surplus_sales
FROM repeated
LEFT JOIN uses USING (dimension, business_key)
GROUP BY ALL
