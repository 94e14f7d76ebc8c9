-- The Kaplan-Meier curve of days to a second order.
WITH people AS (
    SELECT max(order_number) > 1 AS returned,
           coalesce(max(days_since_previous) FILTER (order_number = 2),
                    (SELECT max(purchased_at)::DATE FROM person_orders) - min(purchased_at)::DATE) AS days_since_first
    FROM person_orders
    GROUP BY customer_unique_id
), durations AS (
    SELECT days_since_first, (sum(count(*)) OVER (ORDER BY days_since_first DESC))::BIGINT AS at_risk,
           count(*) FILTER (returned) AS second_orders, count(*) FILTER (NOT returned) AS censored
    FROM people
    GROUP BY days_since_first
)
SELECT *, product(1 - second_orders / at_risk) OVER (ORDER BY days_since_first) AS share_not_returned
FROM durations
