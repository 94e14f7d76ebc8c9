-- Both top-five rankings for the three segments that marketing acts on.
SELECT 'category' AS ranking, rfm_segment, revenue_rank AS rank_in_segment, product_category_name AS label,
       total_orders AS volume, total_revenue, pct_of_segment_revenue
FROM segment_slice
UNION ALL
SELECT 'state', rfm_segment, geo_rank, state, total_customers, total_revenue, pct_of_segment_revenue
FROM top_states_by_segment
WHERE rfm_segment IN ('Champions', 'Potential Loyalists', 'At Risk')
