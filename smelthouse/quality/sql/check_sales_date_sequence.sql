-- Lines of both layers that were ordered after one of their other dates.
SELECT * FROM sales_of_both_layers WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
