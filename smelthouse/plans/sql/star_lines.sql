-- Every fact row with all columns of the dimension rows that it resolves to.
SELECT *
FROM silver_crm_sales_details AS lines (
    order_number, ordered_product, ordering_customer, order_date, shipping_date, due_date,
    sales_amount, quantity, price
)
LEFT JOIN gold_dim_customers ON customer_id = ordering_customer
LEFT JOIN gold_dim_products ON product_number = ordered_product
