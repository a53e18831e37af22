-- Every line repeated for each day on which it is open, and counted per day.
WITH open_days AS (
    SELECT *, sls_order_dt + CAST(unnest(range(sls_ship_dt - sls_order_dt)) AS INTEGER) AS day
    FROM silver_crm_sales_details
    WHERE sls_order_dt < sls_ship_dt
)
SELECT
    day AS snapshot_date,
    count(*) AS open_lines,
    CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS open_sales,
    count(*) FILTER (sls_due_dt < day) AS overdue_lines
FROM open_days
GROUP BY ALL
