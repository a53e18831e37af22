-- Lines and sales per order month in each layer.
WITH cleaned AS (
    SELECT
        CAST(date_trunc('month', sls_order_dt) AS DATE) AS month,
        count(*) AS source_rows,
        CAST(coalesce(sum(raw.sls_sales), 0) AS BIGINT) AS bronze_sales,
        CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS silver_sales
    FROM sales_records
    WHERE dwh_load_date IS NULL
    GROUP BY ALL
),
joined AS (
    SELECT
        CAST(date_trunc('month', order_date) AS DATE) AS month,
        count(*) AS gold_rows,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS gold_sales,
        CAST(
            coalesce(sum(sales_amount) FILTER (customer_key + product_key IS NOT NULL), 0) AS BIGINT
        ) AS resolved_sales
    FROM gold_fact_sales
    GROUP BY ALL
)
SELECT cleaned.*, joined.* EXCLUDE month
FROM cleaned
JOIN joined ON cleaned.month IS NOT DISTINCT FROM joined.month
