-- Each person's orders in sequence, with cohort, month offset and gap since the previous one.
SELECT *, row_number() OVER history AS order_number,
       date_trunc('month', min(purchased_at) OVER history)::DATE AS cohort_month,
       date_diff('month', min(purchased_at) OVER history, purchased_at) AS cohort_index,
       purchased_at::DATE - (lag(purchased_at) OVER history)::DATE AS days_since_previous
FROM (SELECT customer_unique_id, order_id, min(purchased_at) AS purchased_at
      FROM owned_order_rows
      WHERE purchased_at IS NOT NULL
      GROUP BY ALL)
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id)
