-- Sales by gender, marital status, decade of age and product line.
WITH aged AS (
    SELECT
        *,
        year(order_date) - year(birth_date)
            - if(strftime(order_date, '%m%d') < strftime(birth_date, '%m%d'), 1, 0) AS years
    FROM star_lines
    WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
)
SELECT
    gender,
    marital_status,
    CAST(if(years >= 0, years // 10 * 10, NULL) AS INTEGER) AS age_band,
    product_line,
    count(DISTINCT customer_key) AS buyers,
    count(*) AS line_count,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
FROM aged
GROUP BY ALL
