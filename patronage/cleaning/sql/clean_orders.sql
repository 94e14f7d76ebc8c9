-- Orders with their time text parsed.
SELECT order_id, customer_id, order_status,
       CASE WHEN COLUMNS('timestamp|date|_at') >= '0001' THEN try_cast(regexp_extract(
           COLUMNS('timestamp|date|_at'), '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') AS TIMESTAMP)
       END
FROM raw_orders
