-- Sales of the lines that have a customer, per country.
SELECT country, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM star_lines
WHERE customer_key IS NOT NULL
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST
