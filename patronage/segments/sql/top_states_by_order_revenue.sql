-- Each segment's top five states, with every order credited to the state that it came from.
WITH credited AS (
    SELECT t.*,
           coalesce(sum(cents) FILTER (customer_state IS NOT DISTINCT FROM state), 0) AS in_state,
           sum(cents) AS in_segment
    FROM top_states_by_segment t JOIN segmented_lines USING (rfm_segment)
    GROUP BY ALL
)
SELECT rfm_segment, state, total_customers, pct_of_segment_customers, in_state / 100 AS total_revenue,
       round(10000 * in_state / nullif(in_segment, 0)) / 100 AS pct_of_segment_revenue, geo_rank
FROM credited
