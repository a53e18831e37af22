-- Per day of delivery, the lines with an eight-digit number that cleaning could not read as a date.
WITH lines AS (
    SELECT
        CAST(dwh_load_date AS DATE) AS load_day,
        list_min(list_filter(
            [
                if(sls_order_dt IS NULL, raw.sls_order_dt, NULL),
                if(sls_ship_dt IS NULL, raw.sls_ship_dt, NULL),
                if(sls_due_dt IS NULL, raw.sls_due_dt, NULL)
            ],
            lambda number: number BETWEEN 10000000 AND 99999999
        )) AS impossible
    FROM sales_records
    WHERE dwh_load_date IS NOT NULL
)
SELECT
    load_day,
    count(*) AS row_count,
    count(impossible) AS impossible_rows,
    min(impossible) AS smallest_impossible,
    impossible_rows = 0 AS accepted,
    if(accepted, row_count, 0) AS stored_rows
FROM lines
GROUP BY load_day
