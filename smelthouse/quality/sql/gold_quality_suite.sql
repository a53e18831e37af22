-- Repeated surrogate keys and unresolved fact rows, counted.
WITH counts (check_name, rows_checked, issue_count) AS (
    SELECT 'customer_key_unique', coalesce(sum(n), 0), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM gold_dim_customers GROUP BY customer_key)
    UNION ALL
    SELECT 'product_key_unique', coalesce(sum(n), 0), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM gold_dim_products GROUP BY product_key)
    UNION ALL
    SELECT 'fact_resolves', count(*), count(*) - count(customer_key + product_key)
    FROM gold_fact_sales
)
SELECT * REPLACE (CAST(rows_checked AS BIGINT) AS rows_checked), issue_count = 0 AS passed
FROM counts
