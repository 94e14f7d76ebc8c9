-- The raw values as validation sees them: categories translated, and every kind of missing value null.
SELECT table_name, row_id, column_name,
       if(translated IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, translated) AS words,
       if(isnan(amount), NULL, amount) AS amount
FROM (SELECT *, if(column_name = 'product_category_name', product_category_name_english, words) AS translated
      FROM raw_cells LEFT JOIN raw_product_category ON product_category_name = words)
