-- Segments with recent buyers scoring high, beside each buyer's default label.
SELECT rescored.* EXCLUDE (rfm_segment), segment_names.rfm_segment, rescored.rfm_segment AS default_segment
FROM (SELECT * REPLACE (ntile(4) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_unique_id) AS r_score)
      FROM rfm_segments) AS rescored
JOIN segment_names USING (r_score, f_score)
