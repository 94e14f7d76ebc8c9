-- Whether people whose first order arrived late come back less often.
WITH deliveries AS (
    SELECT order_id,
           min(order_delivered_customer_date)::DATE - min(order_estimated_delivery_date)::DATE AS days_late
    FROM clean_orders
    GROUP BY ALL
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS placed FROM person_orders QUALIFY order_number = 1
)
SELECT *, round(10000 * repeat_customers / total_customers) / 100 AS repeat_rate
FROM (SELECT cohort_month,
             CASE WHEN days_late IS NULL THEN 'unknown' WHEN days_late > 0 THEN 'late' ELSE 'on_time' END
                 AS first_delivery,
             count(*) AS total_customers, count(*) FILTER (placed > 1) AS repeat_customers
      FROM firsts JOIN deliveries USING (order_id)
      GROUP BY ALL)
