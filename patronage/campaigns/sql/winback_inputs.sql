-- The audience, cost and profit per success of a win-back campaign for the At Risk segment.
SELECT total_customers AS target_customers, avg_clv_per_customer AS avg_spend,
       0.25::DOUBLE AS gross_margin, 0.5::DOUBLE AS cost_per_outreach,
       total_customers / 2 AS total_campaign_cost,
       round(round(100 * avg_clv_per_customer) / 4) / 100 AS profit_per_reactivation
FROM clv_by_segment
WHERE rfm_segment = 'At Risk'
