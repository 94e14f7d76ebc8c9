-- The segments ranked by customers, by revenue and by average value.
SELECT rfm_segment, total_customers, total_revenue, avg_clv_per_customer,
       row_number() OVER (ORDER BY total_customers DESC, rfm_segment) AS customers_rank,
       row_number() OVER (ORDER BY total_revenue DESC, rfm_segment) AS revenue_rank,
       row_number() OVER (ORDER BY avg_clv_per_customer DESC, rfm_segment) AS value_rank
FROM clv_by_segment
