-- Monthly sales per category beside earlier months.
WITH monthly AS (
    SELECT
        category,
        CAST(date_trunc('month', order_date) AS DATE) AS month,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
    FROM star_lines
    WHERE order_date IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    CAST(sum(other.total_sales) FILTER (year(other.month) = year(this.month)) AS BIGINT)
        AS year_to_date,
    max(other.total_sales) FILTER (datediff('month', other.month, this.month) = 1) AS previous_month,
    max(other.total_sales) FILTER (datediff('month', other.month, this.month) = 12) AS previous_year,
    (this.total_sales - previous_year) / nullif(previous_year, 0) AS yearly_growth
FROM monthly AS this
JOIN monthly AS other
    ON other.category IS NOT DISTINCT FROM this.category AND other.month <= this.month
GROUP BY this.category, this.month, this.total_sales
