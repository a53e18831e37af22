-- Distinct triples of amount, quantity and price that don't multiply out, with their repair.
WITH triples (layer, old_sales, sls_quantity, old_price) AS (
    SELECT DISTINCT layer, sls_sales, sls_quantity, sls_price FROM sales_of_both_layers
)
SELECT
    *,
    CASE
        WHEN sls_quantity IS NOT NULL AND old_price IS NOT NULL THEN sls_quantity * abs(old_price)
        WHEN old_sales > 0 THEN old_sales
    END AS sls_sales_derived,
    CASE
        WHEN old_price > 0 THEN old_price
        WHEN sls_quantity != 0 THEN old_sales / sls_quantity
    END AS sls_price_derived
FROM triples
WHERE coalesce(old_sales != sls_quantity * old_price, true)
ORDER BY ALL
