-- The win-back campaign state by state, with the success rate at which it pays off.
WITH homes AS (
    SELECT DISTINCT ON (customer_unique_id) customer_unique_id, customer_state AS state
    FROM delivered_lines
    ORDER BY purchased_at DESC, customer_state
), audiences AS (
    SELECT state, count(*) AS people, round(sum(cents) / count(cents)) AS mean_cents
    FROM segmented_buyers JOIN homes USING (customer_unique_id)
    WHERE rfm_segment = 'At Risk'
    GROUP BY ALL
)
SELECT state, rate || '%' AS success_rate, people AS target_customers, mean_cents / 100 AS avg_spend,
       round(people * (rate * mean_cents - 20000) / 400) / 100 AS net_profit,
       round((rate * mean_cents - 20000) / 2) / 100 AS roi_pct,
       CASE WHEN mean_cents > 0 THEN 200 / mean_cents END AS break_even_rate
FROM (SELECT *, unnest([1, 3, 5, 8, 10, 15, 20]) AS rate FROM audiences)
