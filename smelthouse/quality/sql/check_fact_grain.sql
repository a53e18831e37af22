-- Order numbers and product keys with several fact rows.
SELECT
    order_number,
    product_key,
    count(*) AS row_count,
    count(DISTINCT fact) AS distinct_rows,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM gold_fact_sales AS fact
WHERE order_number IS NOT NULL AND product_key IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
