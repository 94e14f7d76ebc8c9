-- For each day, the people who ordered on it and in the trailing 30, 90 and 365 days.
SELECT activity_date,
       count(DISTINCT customer_unique_id) FILTER (activity_date = purchased_at::DATE) AS active_1d,
       count(DISTINCT customer_unique_id) FILTER (activity_date - purchased_at::DATE < 30) AS active_30d,
       count(DISTINCT customer_unique_id) FILTER (activity_date - purchased_at::DATE < 90) AS active_90d,
       count(DISTINCT customer_unique_id) AS active_365d
FROM (SELECT DISTINCT purchased_at::DATE AS activity_date FROM person_orders)
JOIN person_orders ON purchased_at::DATE BETWEEN activity_date - 364 AND activity_date
GROUP BY ALL
