-- The month of each person's first order.
SELECT customer_unique_id, date_trunc('month', min(purchased_at))::DATE AS cohort_month
FROM owned_order_rows
WHERE purchased_at IS NOT NULL
GROUP BY ALL
