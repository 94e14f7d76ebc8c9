-- The rows that joins lose because their key has no match.
WITH links(from_table, to_table) AS (VALUES
    ('orders', 'customers'), ('customers', 'orders'), ('order_items', 'orders'), ('orders', 'order_items'),
    ('order_items', 'products'), ('products', 'order_items')
), link_values(from_table, to_table, link_value) AS (
    SELECT 'orders', 'customers', customer_id FROM raw_orders
    UNION ALL SELECT 'customers', 'orders', customer_id FROM raw_customers
    UNION ALL SELECT 'order_items', 'orders', order_id FROM raw_order_items
    UNION ALL SELECT 'orders', 'order_items', order_id FROM raw_orders
    UNION ALL SELECT 'order_items', 'products', product_id FROM raw_order_items
    UNION ALL SELECT 'products', 'order_items', product_id FROM raw_products
), checked AS (
    SELECT *, EXISTS (SELECT 1 FROM link_values b
                      WHERE b.from_table = a.to_table AND b.to_table = a.from_table
                        AND b.link_value = a.link_value) AS is_matched
    FROM link_values a
)
SELECT from_table, to_table, count(is_matched) AS checked_rows,
       count(is_matched) - count(link_value) AS null_keys,
       count(link_value) FILTER (NOT is_matched) AS orphan_rows,
       count(DISTINCT link_value) FILTER (NOT is_matched) AS orphan_values,
       count(*) FILTER (is_matched) AS matched_rows
FROM links LEFT JOIN checked USING (from_table, to_table)
GROUP BY ALL
