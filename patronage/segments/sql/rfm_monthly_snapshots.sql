-- Every buyer's scores and segment as they stood at each month's end.
WITH months AS (
    SELECT DISTINCT date_trunc('month', order_purchase_timestamp)::DATE AS snapshot_month FROM clean_orders
), measures AS (
    SELECT snapshot_month, customer_unique_id,
           last_day(snapshot_month) + 1 - max(purchased_at)::DATE AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(cents) / 100 AS monetary
    FROM months JOIN delivered_lines ON purchased_at::DATE <= last_day(snapshot_month)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY snapshot_month, customer_unique_id
)
SELECT *
FROM (SELECT *,
             ntile(4) OVER (PARTITION BY snapshot_month ORDER BY recency_days, customer_unique_id) AS r_score,
             ntile(4) OVER (PARTITION BY snapshot_month ORDER BY frequency, customer_unique_id) AS f_score,
             ntile(4) OVER (PARTITION BY snapshot_month ORDER BY monetary, customer_unique_id) AS m_score
      FROM measures)
JOIN segment_names USING (r_score, f_score)
