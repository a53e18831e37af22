-- The best record of each customer among the full extract and all deliveries.
SELECT DISTINCT ON (cst_id)
    * EXCLUDE (dwh_load_date, raw_order),
    CASE
        WHEN bool_and(dwh_load_date IS NOT NULL) OVER (PARTITION BY cst_id) THEN 'inserted'
        WHEN dwh_load_date IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM customer_records
ORDER BY cst_id, cst_create_date DESC NULLS LAST, dwh_load_date DESC NULLS LAST, raw_order
