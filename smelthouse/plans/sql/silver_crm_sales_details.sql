-- The cleaned order lines of the full extract.
SELECT * EXCLUDE (dwh_load_date, raw)
FROM sales_records
WHERE dwh_load_date IS NULL
