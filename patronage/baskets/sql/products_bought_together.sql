-- For each product, the five others most often delivered in the same order.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items)
    WHERE order_id IN (SELECT order_id FROM raw_orders WHERE order_status = 'delivered')
)
SELECT a.product_id, row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS pair_rank,
       b.product_id AS other_product_id, count(*) AS shared_orders, count(*) / a.baskets AS confidence
FROM items a JOIN items b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, a.baskets, b.product_id
QUALIFY pair_rank <= 5
