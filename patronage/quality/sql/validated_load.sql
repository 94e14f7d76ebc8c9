-- Every order line with the outcome of the checks.
WITH contested AS (
    SELECT order_id, order_item_id, count(*) > 1 AS is_contested
    FROM (SELECT DISTINCT * FROM clean_order_items)
    GROUP BY ALL
)
SELECT l.*,
       CASE WHEN row_number() OVER (PARTITION BY l) > 1 THEN 'duplicate'
            WHEN is_contested THEN 'key_conflict'
            WHEN (isfinite(price) AND isfinite(freight_value)) IS NOT TRUE THEN 'missing_amount'
            WHEN price < 0 OR freight_value < 0 THEN 'negative_amount'
            WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'unknown_order'
            WHEN product_id IN (SELECT product_id FROM raw_products) THEN 'accepted'
            ELSE 'unknown_product'
       END AS outcome
FROM clean_order_items l JOIN contested USING (order_id, order_item_id)
