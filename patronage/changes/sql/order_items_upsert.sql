-- The order lines after the feed's inserts and corrections.
SELECT *, NULL::BIGINT AS last_change_id
FROM clean_order_items ANTI JOIN order_item_changes USING (order_id, order_item_id)
UNION ALL
SELECT order_id, order_item_id, product_id, seller_id,
       CASE WHEN shipping_limit_date >= '0001' THEN try_cast(regexp_extract(
           shipping_limit_date, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') AS TIMESTAMP)
       END,
       if(isnan(price), NULL, price), if(isnan(freight_value), NULL, freight_value), change_id
FROM order_item_changes
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY changed_at DESC, change_id DESC) = 1
