-- Cohort retention by the categories of people's first orders.
WITH firsts AS (
    SELECT customer_unique_id, product_category_name AS first_category,
           count(*) OVER (PARTITION BY product_category_name, cohort_month) AS total_customers
    FROM person_orders JOIN order_categories USING (order_id)
    WHERE order_number = 1
)
SELECT first_category, cohort_month, cohort_index, total_customers,
       count(DISTINCT customer_unique_id) AS active_customers,
       round(10000 * active_customers / total_customers) / 100 AS retention_rate
FROM firsts JOIN person_orders USING (customer_unique_id)
GROUP BY first_category, cohort_month, cohort_index, total_customers
