-- Per seller, the people whose first order it served, how many of them it kept waiting, and how many came back.
WITH deadlines AS (
    SELECT order_id, seller_id, min(shipping_limit_date) AS due_at
    FROM clean_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
), handovers AS (
    SELECT order_id, min(order_delivered_carrier_date) AS shipped_at FROM clean_orders GROUP BY ALL
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS placed FROM person_orders QUALIFY order_number = 1
)
SELECT *, round(10000 * repeat_customers / new_customers) / 100 AS repeat_rate
FROM (SELECT seller_id, count(*) AS new_customers, count(*) FILTER (shipped_at > due_at) AS shipped_late,
             count(*) FILTER (placed > 1) AS repeat_customers
      FROM firsts JOIN deadlines USING (order_id) JOIN handovers USING (order_id)
      GROUP BY ALL)
