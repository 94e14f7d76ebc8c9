-- Monthly revenue per product rebuilt in full from the merged lines, marking the months that changes touch.
WITH delivered AS (
    SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM clean_orders
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
)
SELECT purchase_month, product_id, count(*) AS line_rows,
       coalesce(sum(try_cast(price::VARCHAR AS DECIMAL(18, 2))
                    + try_cast(freight_value::VARCHAR AS DECIMAL(18, 2))), 0)::DOUBLE AS revenue,
       purchase_month IN (SELECT purchase_month FROM delivered SEMI JOIN order_item_changes USING (order_id))
           AS rewritten
FROM delivered JOIN order_items_upsert USING (order_id)
GROUP BY purchase_month, product_id
