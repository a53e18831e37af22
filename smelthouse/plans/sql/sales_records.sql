-- Every order line of the full extract and of later deliveries, cleaned, beside its raw values.
WITH raw AS (
    SELECT *, CAST(NULL AS TIMESTAMP) AS dwh_load_date FROM crm_sales_details
    UNION ALL BY NAME
    SELECT * FROM crm_sales_delta
),
calendar AS (
    SELECT number, CAST(try_strptime(CAST(number AS TEXT), '%Y%m%d') AS DATE) AS day
    FROM (SELECT DISTINCT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS number FROM raw)
    WHERE number BETWEEN 10000000 AND 99999999
)
SELECT
    raw.sls_ord_num,
    raw.sls_prd_key,
    raw.sls_cust_id,
    ordered.day AS sls_order_dt,
    shipped.day AS sls_ship_dt,
    due.day AS sls_due_dt,
    CASE
        WHEN raw.sls_quantity IS NOT NULL AND raw.sls_price IS NOT NULL
            THEN raw.sls_quantity * abs(raw.sls_price)
        WHEN raw.sls_sales > 0 THEN raw.sls_sales
    END AS sls_sales,
    raw.sls_quantity,
    CASE
        WHEN raw.sls_price > 0 THEN raw.sls_price
        WHEN raw.sls_quantity != 0
            THEN CAST(round_even(raw.sls_sales / raw.sls_quantity, 0) AS BIGINT)
    END AS sls_price,
    raw.dwh_load_date,
    raw
FROM raw
LEFT JOIN calendar AS ordered ON ordered.number = raw.sls_order_dt
LEFT JOIN calendar AS shipped ON shipped.number = raw.sls_ship_dt
LEFT JOIN calendar AS due ON due.number = raw.sls_due_dt
