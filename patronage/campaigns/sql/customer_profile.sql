-- One marketing record per person, non-buyers included.
WITH people AS (
    SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT customer_state) AS states
    FROM raw_customers
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT customer_unique_id, cohort_month, count(*) AS placed, min(purchased_at) AS first_purchase,
           max(purchased_at) AS last_purchase, median(days_since_previous) AS median_gap_days
    FROM person_orders
    GROUP BY ALL
), variety AS (
    SELECT customer_unique_id, count(DISTINCT product_id) AS bought FROM delivered_lines GROUP BY ALL
)
SELECT customer_unique_id, accounts, states, coalesce(placed, 0) AS total_orders, first_purchase, last_purchase,
       cohort_month, median_gap_days, coalesce(bought, 0) AS products, recency_days, monetary, rfm_segment
FROM people
LEFT JOIN history USING (customer_unique_id)
LEFT JOIN variety USING (customer_unique_id)
LEFT JOIN rfm_segments USING (customer_unique_id)
