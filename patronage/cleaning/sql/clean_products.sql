-- The catalogue with English or unknown categories and repaired column names.
SELECT product_id,
       coalesce(product_category_name, 'unknown') AS product_category_name,
       if(isnan(product_name_lenght), NULL, product_name_lenght) AS product_name_length,
       if(isnan(product_description_lenght), NULL, product_description_lenght) AS product_description_length,
       if(isnan(COLUMNS('_qty$|_g$|_cm$')), NULL, COLUMNS('_qty$|_g$|_cm$'))
FROM translate_categories
