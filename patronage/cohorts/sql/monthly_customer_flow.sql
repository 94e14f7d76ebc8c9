-- Each month's new, retained, reactivated and lost customers.
WITH active AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', purchased_at)::DATE AS activity_month, cohort_index
    FROM person_orders
), carried AS (
    SELECT customer_unique_id, last_day(activity_month) + 1 AS activity_month, true AS was_active FROM active
)
SELECT activity_month, count(cohort_index) AS active_customers,
       count(*) FILTER (cohort_index = 0) AS new_customers,
       count(cohort_index) FILTER (was_active) AS retained_customers,
       count(*) FILTER (cohort_index > 0 AND was_active IS NULL) AS reactivated_customers,
       count(*) FILTER (cohort_index IS NULL) AS lost_customers
FROM active FULL JOIN carried USING (customer_unique_id, activity_month)
WHERE activity_month <= (SELECT max(activity_month) FROM active)
GROUP BY ALL
