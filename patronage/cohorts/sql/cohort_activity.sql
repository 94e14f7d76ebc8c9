-- The month offsets from their cohort at which each person ordered.
SELECT DISTINCT customer_unique_id, cohort_month, date_diff('month', cohort_month, purchased_at) AS cohort_index
FROM owned_order_rows JOIN customer_cohorts USING (customer_unique_id)
