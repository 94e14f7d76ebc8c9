-- What each segment bought, by year and category; an example for the sql command.
SELECT rfm_segment,
       CAST(year(order_purchase_timestamp) AS BIGINT) AS purchase_year,
       product_category_name,
       count(*) AS line_rows,
       count(DISTINCT customer_unique_id) AS buyers,
       count(DISTINCT seller_id) AS sellers,
       max(order_purchase_timestamp) AS last_purchase
FROM orders
JOIN order_items USING (order_id)
JOIN customers USING (customer_id)
JOIN products USING (product_id)
JOIN rfm_segments USING (customer_unique_id)
WHERE order_status = 'delivered'
GROUP BY ALL;
