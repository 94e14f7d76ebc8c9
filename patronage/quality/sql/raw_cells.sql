-- Every value of the four raw tables, as text or as a number, with the row that it stands in.
WITH customers AS (SELECT 'customers' AS table_name, row_number() OVER () AS row_id, * FROM raw_customers),
     orders AS (SELECT 'orders' AS table_name, row_number() OVER () AS row_id, * FROM raw_orders),
     lines AS MATERIALIZED (SELECT 'order_items' AS table_name, row_number() OVER () AS row_id, * FROM raw_order_items),
     products AS MATERIALIZED (SELECT 'products' AS table_name, row_number() OVER () AS row_id, * FROM raw_products)
SELECT table_name, row_id, column_name, words, amount
FROM (
    FROM customers UNPIVOT INCLUDE NULLS (words FOR column_name IN (COLUMNS('^customer')))
    UNION ALL BY NAME
    FROM orders UNPIVOT INCLUDE NULLS (words FOR column_name IN (COLUMNS('^order|^customer')))
    UNION ALL BY NAME
    FROM lines UNPIVOT INCLUDE NULLS (words FOR column_name IN (order_id, product_id, seller_id, shipping_limit_date))
    UNION ALL BY NAME
    FROM lines UNPIVOT INCLUDE NULLS (amount FOR column_name IN (order_item_id, price, freight_value))
    UNION ALL BY NAME
    FROM products UNPIVOT INCLUDE NULLS (words FOR column_name IN (product_id, product_category_name))
    UNION ALL BY NAME
    FROM products UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS('(_lenght|_qty|_g|_cm)$')))
)
