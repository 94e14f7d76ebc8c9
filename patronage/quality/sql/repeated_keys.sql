-- The keys that occur more than once, telling plain copies from conflicting versions.
WITH keyed_rows AS (
    SELECT table_name, row_id,
           max(words) FILTER (column_name = CASE table_name WHEN 'customers' THEN 'customer_id'
                                                            WHEN 'products' THEN 'product_id'
                                                            ELSE 'order_id' END) AS key_value,
           (max(amount) FILTER (column_name = 'order_item_id'))::BIGINT AS order_item_id,
           list((words, amount) ORDER BY column_name) AS content
    FROM raw_cells
    GROUP BY table_name, row_id
), per_column AS (
    SELECT table_name, key_value, order_item_id, column_name, count(*) AS row_count,
           count(DISTINCT content) AS versions, count(DISTINCT (words, amount)) > 1 AS differs
    FROM keyed_rows JOIN raw_cells USING (table_name, row_id)
    GROUP BY table_name, key_value, order_item_id, column_name
)
SELECT table_name, key_value, order_item_id, row_count, versions,
       string_agg(column_name, ',' ORDER BY column_number) FILTER (differs) AS differing_columns
FROM per_column JOIN known_columns USING (table_name, column_name)
WHERE row_count > 1
GROUP BY ALL
