-- The values of the coded columns, counted.
SELECT *, count(*) AS row_count
FROM text_of_both_layers
WHERE column_name IN ('cst_gndr', 'cst_marital_status', 'prd_line', 'gen', 'cat', 'subcat')
GROUP BY ALL
