-- Sales of all fact rows per order month.
SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS month,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM star_lines
GROUP BY ALL
ORDER BY month NULLS LAST
