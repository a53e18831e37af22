-- Customer numbers that don't occur exactly once in each of the three customer tables.
WITH mentions (customer_number, source) AS (
    SELECT cst_key, 'crm' FROM silver_crm_cust_info
    UNION ALL SELECT cid, 'demographics' FROM silver_erp_cust_az12
    UNION ALL SELECT cid, 'locations' FROM silver_erp_loc_a101
)
SELECT
    customer_number,
    count(*) FILTER (source = 'crm') AS crm_rows,
    count(*) FILTER (source = 'demographics') AS demographic_rows,
    count(*) FILTER (source = 'locations') AS location_rows
FROM mentions
WHERE customer_number IS NOT NULL
GROUP BY ALL
HAVING [crm_rows, demographic_rows, location_rows] != [1, 1, 1]
