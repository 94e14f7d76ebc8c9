-- Revenue by spend percentile, the biggest spenders first.
SELECT spend_percentile, count(*) AS people, sum(cents) / 100 AS revenue,
       min(cents) / 100 AS min_spend, max(cents) / 100 AS max_spend,
       (sum(count(*)) OVER so_far)::BIGINT AS cumulative_people,
       sum(sum(cents)) OVER so_far / 100 AS cumulative_revenue,
       sum(sum(cents)) OVER so_far / nullif(sum(sum(cents)) OVER (), 0) AS cumulative_share
FROM (SELECT cents, ntile(100) OVER (ORDER BY cents DESC) AS spend_percentile
      FROM buyer_measures
      WHERE customer_unique_id IS NOT NULL AND cents IS NOT NULL)
GROUP BY spend_percentile
WINDOW so_far AS (ORDER BY spend_percentile)
