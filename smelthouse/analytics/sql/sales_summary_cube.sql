-- Sales in all eight groupings over year, country and category.
SELECT
    CAST(grouping(order_year, country, category) AS INTEGER) AS level,
    order_year,
    country,
    category,
    count(*) AS line_count,
    count(DISTINCT order_number) AS order_count,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM star_lines)
GROUP BY CUBE (order_year, country, category)
HAVING line_count > 0
