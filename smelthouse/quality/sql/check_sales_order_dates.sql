-- Raw order dates out of range, and cleaned lines without an order date.
SELECT layer, sls_ord_num, sls_prd_key, nullif(sls_order_dt, 0) AS sls_order_dt
FROM sales_of_both_layers AS lines
WHERE if(
    layer = 'bronze', lines.sls_order_dt NOT BETWEEN 19000101 AND 20500101, lines.sls_order_dt IS NULL
)
