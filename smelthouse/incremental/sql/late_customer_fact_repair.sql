-- The fact rows without a customer whose id a delivery brought, under that customer's first key.
SELECT
    order_number, product_key, newcomers.customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price, newcomers.customer_id
FROM star_lines
JOIN (
    SELECT customer_id, min(customer_key) AS customer_key
    FROM dim_customers_stable_keys
    WHERE is_new
    GROUP BY ALL
) AS newcomers ON newcomers.customer_id = ordering_customer
WHERE star_lines.customer_key IS NULL
