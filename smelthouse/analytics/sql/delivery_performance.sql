-- Shipping times and late lines per country and order month.
SELECT
    country,
    CAST(date_trunc('month', order_date) AS DATE) AS month,
    count(*) AS line_count,
    count(*) FILTER (shipping_date > due_date) AS late_lines,
    late_lines / line_count AS late_share,
    avg(shipping_date - order_date) AS mean_days,
    CAST(list_sort(list(shipping_date - order_date))[(9 * line_count + 9) // 10] AS INTEGER)
        AS p90_days
FROM star_lines
WHERE due_date IS NOT NULL AND order_date <= shipping_date
GROUP BY country, month
