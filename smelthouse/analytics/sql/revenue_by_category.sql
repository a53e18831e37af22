-- Sales of the lines that have a product, per category.
SELECT category, CAST(sum(sales_amount) AS BIGINT) AS total_revenue
FROM star_lines
WHERE product_key IS NOT NULL
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST
