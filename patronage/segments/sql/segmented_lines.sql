-- The delivered lines of known people, each with its buyer's segment.
SELECT delivered_lines.*, rfm_segment FROM delivered_lines JOIN segmented_buyers USING (customer_unique_id)
