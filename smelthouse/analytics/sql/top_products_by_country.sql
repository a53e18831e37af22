-- The ten products with the highest sales in each country.
WITH totals AS (
    SELECT
        country, product_key, product_number, product_name,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
    FROM star_lines
    WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    country,
    CAST(row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, product_key) AS INTEGER)
        AS position,
    * EXCLUDE country
FROM totals
QUALIFY position <= 10
