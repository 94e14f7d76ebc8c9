-- Buyer measures with quartile scores and segment.
SELECT *
FROM (SELECT *,
             ntile(4) OVER (ORDER BY recency_days, customer_unique_id) AS r_score,
             ntile(4) OVER (ORDER BY frequency, customer_unique_id) AS f_score,
             ntile(4) OVER (ORDER BY cents, customer_unique_id) AS m_score
      FROM buyer_measures)
JOIN segment_names USING (r_score, f_score)
