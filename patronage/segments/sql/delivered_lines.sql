-- Every combination of a delivered order, a line of it and a row of its account, valued in cents.
SELECT order_id, order_item_id, customer_id, customer_unique_id, customer_state, product_id,
       order_purchase_timestamp AS purchased_at, cents
FROM clean_orders
JOIN priced_items USING (order_id)
JOIN raw_customers USING (customer_id)
WHERE order_status = 'delivered'
