-- Active customers per first-order month and month since.
WITH lines AS (
    SELECT
        *,
        CAST(date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id)) AS DATE)
            AS cohort_month
    FROM silver_crm_sales_details
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT
    cohort_month,
    CAST(datediff('month', cohort_month, sls_order_dt) AS INTEGER) AS months_since,
    count(DISTINCT sls_cust_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales
FROM lines
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
