-- The revenue that each cohort has brought in per acquired customer as the months pass.
WITH months AS (
    SELECT DISTINCT date_trunc('month', purchased_at) AS calendar_month FROM owned_order_rows
), sold AS (
    SELECT cohort_month, date_trunc('month', purchased_at) AS calendar_month,
           count(DISTINCT customer_unique_id) AS people, sum(cents) AS spent
    FROM delivered_lines JOIN customer_cohorts USING (customer_unique_id)
    GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, calendar_month) AS cohort_index, total_customers,
       coalesce(people, 0) AS buyers, coalesce(spent, 0) / 100 AS revenue,
       sum(coalesce(spent, 0)) OVER (PARTITION BY cohort_month ORDER BY calendar_month) / 100 AS cumulative_revenue,
       cumulative_revenue / total_customers AS value_per_customer
FROM cohort_sizes
JOIN months ON calendar_month >= cohort_month
LEFT JOIN sold USING (cohort_month, calendar_month)
