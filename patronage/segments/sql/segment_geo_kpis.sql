-- People, revenue and their shares for every segment and state, counting spend once per account row.
WITH sums AS (
    SELECT rfm_segment, customer_state AS state, count(DISTINCT customer_unique_id) AS people, sum(cents) AS spent
    FROM segmented_buyers JOIN raw_customers USING (customer_unique_id)
    GROUP BY ALL
)
SELECT rfm_segment, state,
       people AS total_customers,
       round(10000 * people / sum(people) OVER segment) / 100 AS pct_of_segment_customers,
       spent / 100 AS total_revenue,
       round(10000 * spent / nullif(sum(spent) OVER segment, 0)) / 100 AS pct_of_segment_revenue
FROM sums
WINDOW segment AS (PARTITION BY rfm_segment)
