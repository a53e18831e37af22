-- Lines and sales per month, by whether a line is stored before the merge, after it or both.
WITH lines (day, amount, is_before, is_after) AS (
    SELECT sls_order_dt, sls_sales, false, true FROM last_delivered_lines
    UNION ALL
    SELECT stored.sls_order_dt, stored.sls_sales, true, delivered.load_day IS NULL
    FROM silver_crm_sales_details AS stored
    LEFT JOIN last_delivered_lines AS delivered USING (sls_ord_num, sls_prd_key)
)
SELECT
    CAST(date_trunc('month', day) AS DATE) AS month,
    count(*) FILTER (is_before) AS rows_before,
    CAST(coalesce(sum(amount) FILTER (is_before), 0) AS BIGINT) AS sales_before,
    count(*) FILTER (is_after) AS rows_after,
    CAST(coalesce(sum(amount) FILTER (is_after), 0) AS BIGINT) AS sales_after,
    bool_or(is_before != is_after) AS rewritten
FROM lines
GROUP BY ALL
