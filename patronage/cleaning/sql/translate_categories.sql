-- The raw catalogue with English categories, null where there is no translation.
SELECT p.* REPLACE (t.product_category_name_english AS product_category_name)
FROM raw_products p
LEFT JOIN raw_product_category t ON p.product_category_name = t.product_category_name
