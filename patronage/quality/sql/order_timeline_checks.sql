-- Orders whose times are missing or in an impossible order.
SELECT order_id, rule_name, count(*) AS row_count
FROM (SELECT order_id,
             order_purchase_timestamp IS NULL AS no_purchase_time,
             order_status = 'delivered' AND order_delivered_customer_date IS NULL AS delivered_without_time,
             order_approved_at < order_purchase_timestamp AS approved_before_purchase,
             order_delivered_carrier_date < order_approved_at AS shipped_before_approval,
             order_delivered_customer_date < order_delivered_carrier_date AS arrived_before_shipping,
             order_estimated_delivery_date::DATE < order_purchase_timestamp::DATE AS promised_before_purchase
      FROM clean_orders) UNPIVOT (broken FOR rule_name IN (* EXCLUDE (order_id)))
WHERE broken
GROUP BY ALL
