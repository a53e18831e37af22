-- Every sales value that cleaning changed or discarded.
WITH cells AS (
    SELECT
        sls_ord_num,
        sls_prd_key,
        unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_price'])
            AS column_name,
        unnest([raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt, raw.sls_sales, raw.sls_price])
            AS old_value,
        unnest([
            CAST(strftime(sls_order_dt, '%Y%m%d') AS BIGINT),
            CAST(strftime(sls_ship_dt, '%Y%m%d') AS BIGINT),
            CAST(strftime(sls_due_dt, '%Y%m%d') AS BIGINT),
            sls_sales,
            sls_price
        ]) AS new_value
    FROM sales_records
    WHERE dwh_load_date IS NULL
)
SELECT
    *,
    CASE
        WHEN old_value IS NULL THEN 'missing'
        WHEN old_value <= 0 THEN 'not_positive'
        WHEN ends_with(column_name, '_dt') THEN 'malformed'
        ELSE 'inconsistent'
    END AS reason
FROM cells
WHERE old_value IS DISTINCT FROM new_value
