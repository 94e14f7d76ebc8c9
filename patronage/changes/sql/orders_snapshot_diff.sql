-- The orders that were added, removed or changed between the export and the end of the feed.
WITH versions AS (
    SELECT DISTINCT false AS is_new, COLUMNS(*)::VARCHAR FROM clean_orders
    UNION ALL
    SELECT DISTINCT true, COLUMNS(* EXCLUDE (last_change_id))::VARCHAR FROM orders_upsert
), counted AS (
    SELECT order_id, count(*) FILTER (NOT is_new) AS old_versions, count(*) FILTER (is_new) AS new_versions
    FROM versions
    GROUP BY ALL
), one_sided AS (
    SELECT DISTINCT order_id, column_name
    FROM versions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (order_id, is_new)))
    GROUP BY order_id, column_name, cell
    HAVING count(DISTINCT is_new) = 1
)
SELECT order_id,
       CASE WHEN old_versions = 0 THEN 'added' WHEN new_versions = 0 THEN 'removed' ELSE 'changed' END AS difference,
       if(difference = 'changed', string_agg(column_name, ',' ORDER BY column_number), NULL) AS changed_columns,
       old_versions, new_versions
FROM counted JOIN one_sided USING (order_id) JOIN known_columns USING (column_name)
WHERE table_name = 'orders'
GROUP BY order_id, old_versions, new_versions
