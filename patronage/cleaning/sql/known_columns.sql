-- The columns of the four exported tables, with the type that each should have.
WITH layouts(table_name, names) AS (VALUES
    ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city',
                   'customer_state']),
    ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
                'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date']),
    ('order_items', ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price',
                     'freight_value']),
    ('products', ['product_id', 'product_category_name', 'product_name_lenght', 'product_description_lenght',
                  'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm',
                  'product_width_cm'])
)
SELECT table_name, column_number, column_name,
       CASE WHEN column_name = 'order_item_id' THEN 'bigint'
            WHEN regexp_matches(column_name, '(price|_value|_lenght|_qty|_g|_cm)$') THEN 'double'
            WHEN regexp_matches(column_name, 'timestamp|date|_at') THEN 'timestamp_ntz'
            ELSE 'string'
       END AS data_type
FROM (SELECT table_name, generate_subscripts(names, 1) AS column_number, unnest(names) AS column_name
      FROM layouts)
