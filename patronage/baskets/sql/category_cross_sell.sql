-- The categories that the same people buy, segment by segment.
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY rfm_segment, category) AS buyers,
           count(DISTINCT customer_unique_id) OVER (PARTITION BY rfm_segment) AS people
    FROM (SELECT DISTINCT rfm_segment, customer_unique_id, product_category_name AS category
          FROM segmented_lines JOIN clean_products USING (product_id)
          WHERE product_category_name <> 'unknown')
)
SELECT a.rfm_segment, a.category AS category_a, b.category AS category_b, count(*) AS buyers_both,
       a.buyers AS buyers_a, b.buyers AS buyers_b, count(*) / a.buyers AS confidence,
       count(*) / a.buyers * a.people / b.buyers AS lift
FROM bought a JOIN bought b USING (customer_unique_id)
WHERE a.category <> b.category
GROUP BY a.rfm_segment, a.category, b.category, a.buyers, b.buyers, a.people
