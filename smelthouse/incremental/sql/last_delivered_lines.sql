-- The latest delivery of each order line, cleaned.
SELECT DISTINCT ON (sls_ord_num, sls_prd_key)
    * EXCLUDE (dwh_load_date, raw), CAST(dwh_load_date AS DATE) AS load_day
FROM sales_records
WHERE dwh_load_date IS NOT NULL AND sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
ORDER BY sls_ord_num, sls_prd_key, dwh_load_date DESC, raw
