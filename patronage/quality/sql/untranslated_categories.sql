-- The raw categories that end up unknown, how much they sell, and what they probably mean.
WITH untranslated AS (
    SELECT DISTINCT product_id, p.product_category_name AS category,
           CASE WHEN p.product_category_name IS NULL THEN 'no_category'
                WHEN t.product_category_name IS NULL THEN 'not_listed'
                ELSE 'no_translation'
           END AS reason
    FROM raw_products p LEFT JOIN raw_product_category t ON p.product_category_name = t.product_category_name
    WHERE product_category_name_english IS NULL
)
SELECT category AS product_category_name, reason, count(DISTINCT product_id) AS products,
       count(order_id) AS line_rows,
       (SELECT min(product_category_name_english) FROM raw_product_category t
        WHERE trim(lower(t.product_category_name), ' ') = trim(lower(category), ' ')) AS suggestion
FROM untranslated LEFT JOIN raw_order_items USING (product_id)
GROUP BY category, reason
