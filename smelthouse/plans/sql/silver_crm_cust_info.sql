-- Each customer's latest record in the full extract.
SELECT DISTINCT ON (cst_id) * EXCLUDE (dwh_load_date, raw_order)
FROM customer_records
WHERE dwh_load_date IS NULL
ORDER BY cst_id, cst_create_date DESC NULLS LAST, raw_order
