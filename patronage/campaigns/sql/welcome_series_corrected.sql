-- The welcome series valued with a pooled retention rate that is a true fraction.
SELECT lift || '%' AS retention_improvement,
       returned / could_return AS baseline_rate,
       returned * (100 + lift) / (100 * could_return) AS new_rate,
       above / below AS additional_customers_per_month,
       round(above * net_cents / below) / 100 AS net_value_per_month,
       round(12 * above * net_cents / below) / 100 AS annual_net_value
FROM (SELECT *, people * returned * lift AS above, 100 * cohorts * could_return AS below FROM welcome_scenarios)
