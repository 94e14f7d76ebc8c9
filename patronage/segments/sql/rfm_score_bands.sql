-- The values behind each score, and how many people owe theirs to the tie-break.
WITH scores AS (
    SELECT 'recency_days' AS measure, r_score AS score, recency_days::DOUBLE AS amount FROM rfm_segments
    UNION ALL SELECT 'frequency', f_score, frequency FROM rfm_segments
    UNION ALL SELECT 'monetary', m_score, monetary FROM rfm_segments
)
SELECT measure, score, count(*) AS people, min(amount) AS min_value, max(amount) AS max_value,
       count(*) FILTER (is_tied) AS tied_people
FROM (SELECT *, count(DISTINCT score) OVER (PARTITION BY measure, amount) > 1 AS is_tied FROM scores)
GROUP BY ALL
