-- The At Risk customers in order of value, each with the category to feature.
WITH favorites AS (
    SELECT customer_unique_id, product_category_name AS favorite_category, sum(cents) / 100 AS favorite_revenue
    FROM delivered_lines JOIN clean_products USING (product_id)
    WHERE product_category_name <> 'unknown' AND cents IS NOT NULL
    GROUP BY customer_unique_id, product_category_name
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY sum(cents) DESC, product_category_name) = 1
)
SELECT customer_unique_id, row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS contact_rank,
       recency_days, frequency, monetary, favorite_category, favorite_revenue
FROM rfm_segments LEFT JOIN favorites USING (customer_unique_id)
WHERE rfm_segment = 'At Risk' AND customer_unique_id IS NOT NULL
