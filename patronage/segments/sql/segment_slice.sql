-- The top categories of the three segments that marketing acts on.
SELECT * FROM top_categories_by_segment WHERE rfm_segment IN ('Champions', 'Potential Loyalists', 'At Risk')
