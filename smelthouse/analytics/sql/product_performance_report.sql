-- Sales figures and the cumulative share of revenue of every product row.
WITH figures AS (
    SELECT
        product_key,
        product_number,
        category,
        count(DISTINCT customer_key) AS buyers,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
        CAST(coalesce(sum(sales_amount - quantity * product_cost), 0) AS BIGINT) AS margin
    FROM gold_dim_products
    LEFT JOIN gold_fact_sales USING (product_key)
    GROUP BY ALL
)
SELECT
    *,
    sum(total_sales) OVER (ORDER BY total_sales DESC, product_key)
        / nullif(sum(total_sales) OVER (), 0) AS cumulative_share
FROM figures
