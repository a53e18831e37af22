-- Frequent sets, each size found by adding every later product of an order to the size before.
WITH overall AS (
    SELECT count(DISTINCT basket) AS orders, greatest(10, orders / 10000) AS needed
    FROM order_contents
),
twos AS (
    SELECT basket, [smaller.item, more.item] AS products
    FROM order_contents AS smaller JOIN order_contents AS more USING (basket)
    WHERE smaller.item < more.item
    QUALIFY count(*) OVER (PARTITION BY smaller.item, more.item) >= (SELECT needed FROM overall)
),
threes AS (
    SELECT basket, list_append(twos.products, item) AS products
    FROM twos JOIN order_contents USING (basket)
    WHERE twos.products[2] < item
    QUALIFY count(*) OVER (PARTITION BY twos.products, item) >= (SELECT needed FROM overall)
),
fours AS (
    SELECT basket, list_append(threes.products, item) AS products
    FROM threes JOIN order_contents USING (basket)
    WHERE threes.products[3] < item
    QUALIFY count(*) OVER (PARTITION BY threes.products, item) >= (SELECT needed FROM overall)
)
SELECT
    products,
    CAST(len(products) AS INTEGER) AS bundle_size,
    count(*) AS order_count,
    count(*) / (SELECT orders FROM overall) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY products
