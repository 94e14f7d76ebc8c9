-- Delivered lines, buyers and sellers by segment, year and category.
SELECT rfm_segment, year(order_purchase_timestamp) AS purchase_year, product_category_name, count(*) AS line_rows,
       count(DISTINCT customer_unique_id) AS buyers, count(DISTINCT seller_id) AS sellers,
       max(order_purchase_timestamp) AS last_purchase
FROM clean_orders JOIN raw_order_items USING (order_id) JOIN raw_customers USING (customer_id)
JOIN clean_products USING (product_id) JOIN rfm_segments USING (customer_unique_id)
WHERE order_status = 'delivered'
GROUP BY ALL
