-- Lifetime figures and the rank by spend of every customer row.
WITH figures AS (
    SELECT
        customer_key,
        customer_id,
        country,
        count(DISTINCT order_number) AS order_count,
        count(DISTINCT product_key) AS product_count,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
        min(order_date) AS first_order,
        max(order_date) AS last_order
    FROM gold_dim_customers
    LEFT JOIN gold_fact_sales USING (customer_key)
    GROUP BY ALL
)
SELECT
    *,
    CAST(DATE '2025-04-01' - last_order AS INTEGER) AS recency_days,
    total_sales / nullif(order_count, 0) AS average_order,
    rank() OVER (ORDER BY total_sales DESC) AS sales_rank
FROM figures
