-- Fact rows without a customer or without a product.
SELECT
    order_number, product_key, customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price, customer_number, product_number,
    CASE
        WHEN coalesce(customer_key, product_key) IS NULL THEN 'both'
        WHEN customer_key IS NULL THEN 'customer'
        WHEN product_key IS NULL THEN 'product'
    END AS missing
FROM star_lines
WHERE missing IS NOT NULL
