-- Type, rows and nulls of every gold column.
WITH filled AS (
    SELECT 'dim_customers' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM gold_dim_customers) ON * EXCLUDE n)
    UNION ALL
    SELECT 'dim_products', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM gold_dim_products) ON * EXCLUDE n)
    UNION ALL
    SELECT 'fact_sales', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM gold_fact_sales) ON * EXCLUDE n)
)
SELECT
    table_name,
    name AS column_name,
    CASE
        WHEN name = 'maintenance' THEN 'boolean'
        WHEN ends_with(name, 'date') THEN 'date'
        WHEN regexp_matches(name, '(key|customer_id|product_id|cost|amount|quantity|price)$')
            THEN 'bigint'
        ELSE 'string'
    END AS data_type,
    n AS row_count,
    n - value AS null_count
FROM filled
