-- The orders after the feed's inserts, updates and deletes.
SELECT *, NULL::BIGINT AS last_change_id FROM clean_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_status,
       CASE WHEN COLUMNS('^order_.*(timestamp|date|_at)') >= '0001' THEN try_cast(regexp_extract(
           COLUMNS('^order_.*(timestamp|date|_at)'),
           '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') AS TIMESTAMP)
       END,
       change_id
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
