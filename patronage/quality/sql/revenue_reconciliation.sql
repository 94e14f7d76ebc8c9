-- The gap between the money in the raw order lines and the revenue that reports show.
WITH entries AS (
    SELECT CASE WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'no_order'
                WHEN order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_status = 'delivered')
                    THEN 'not_delivered'
                WHEN order_id NOT IN (SELECT order_id FROM delivered_lines) THEN 'no_account'
                ELSE 'counted'
           END AS bucket, cents, 1 AS weight
    FROM priced_items
), with_copies AS (
    SELECT * FROM entries
    UNION ALL SELECT 'multiplied', cents, 1 FROM delivered_lines
    UNION ALL SELECT 'multiplied', cents, -1 FROM entries WHERE bucket = 'counted'
    UNION ALL SELECT unnest(['no_order', 'not_delivered', 'no_account', 'counted', 'multiplied']), 0, 0
)
SELECT bucket, sum(weight)::BIGINT AS line_rows, sum(if(cents IS NULL, weight, 0))::BIGINT AS unvalued_rows,
       sum(cents * weight) / 100 AS revenue
FROM with_copies
GROUP BY ALL
