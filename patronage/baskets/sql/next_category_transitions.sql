-- What people buy next after each category, and how soon.
SELECT a.product_category_name AS from_category, b.product_category_name AS to_category,
       count(*) AS transitions, count(DISTINCT later.customer_unique_id) AS people,
       count(*) / sum(count(*)) OVER (PARTITION BY a.product_category_name) AS share,
       avg(later.days_since_previous) AS mean_gap_days
FROM person_orders earlier
JOIN person_orders later
  ON later.customer_unique_id = earlier.customer_unique_id AND later.order_number = earlier.order_number + 1
JOIN order_categories a ON a.order_id = earlier.order_id
JOIN order_categories b ON b.order_id = later.order_id
GROUP BY a.product_category_name, b.product_category_name
