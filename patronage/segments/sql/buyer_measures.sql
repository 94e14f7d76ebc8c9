-- Every buyer's recency, number of orders and spend in cents.
SELECT customer_unique_id,
       (SELECT * FROM analysis_date) - max(purchased_at)::DATE AS recency_days,
       count(DISTINCT order_id) AS frequency,
       sum(cents) AS cents
FROM delivered_lines
GROUP BY customer_unique_id
