-- The segment for each pair of recency and frequency scores.
SELECT r_score, f_score,
       if(f_score >= 3, ['At Risk', 'At Risk', 'Champions', 'Champions'],
          ['Hibernating', 'Needs Attention', 'Potential Loyalists', 'Potential Loyalists'])[r_score] AS rfm_segment
FROM (SELECT pair // 4 + 1 AS r_score, pair % 4 + 1 AS f_score FROM range(16) AS pairs(pair))
