-- All pairs within each order, counted.
WITH contents AS (SELECT *, count(*) OVER (PARTITION BY item) AS orders FROM order_contents)
SELECT
    a.item AS product_a,
    b.item AS product_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT basket) FROM order_contents) / (a.orders * b.orders) AS lift
FROM contents AS a
JOIN contents AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders
HAVING pair_orders >= 3
