-- Monthly revenue by the state where the account was at the moment of purchase.
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, held.customer_state AS state,
       count(DISTINCT order_id) AS total_orders, coalesce(sum(cents), 0) / 100 AS revenue,
       coalesce(sum(cents) FILTER (held.customer_state IS DISTINCT FROM latest.customer_state), 0) / 100
           AS moved_revenue
FROM clean_orders
JOIN priced_items USING (order_id)
JOIN account_history held USING (customer_id)
JOIN account_history latest USING (customer_id)
WHERE order_status = 'delivered' AND latest.is_current
  AND order_purchase_timestamp >= coalesce(held.valid_from, '-infinity')
  AND order_purchase_timestamp < coalesce(held.valid_to, 'infinity')
GROUP BY ALL
