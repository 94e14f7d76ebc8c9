-- The order lines of all loaded uploads as one typed table.
SELECT upload_id, record_number,
       max(as_text) FILTER (column_name = 'order_id') AS order_id,
       max(as_integer) FILTER (column_name = 'order_item_id') AS order_item_id,
       max(as_text) FILTER (column_name = 'product_id') AS product_id,
       max(as_text) FILTER (column_name = 'seller_id') AS seller_id,
       max(as_time) FILTER (column_name = 'shipping_limit_date') AS shipping_limit_date,
       max(as_number) FILTER (column_name = 'price') AS price,
       max(as_number) FILTER (column_name = 'freight_value') AS freight_value
FROM upload_values
WHERE table_name = 'order_items'
GROUP BY ALL
