-- The distinct categories of each order's lines.
SELECT DISTINCT order_id, product_category_name FROM raw_order_items JOIN clean_products USING (product_id)
