-- The accounts of all loaded uploads.
SELECT upload_id, record_number,
       max(as_text) FILTER (column_name = 'customer_id') AS customer_id,
       max(as_text) FILTER (column_name = 'customer_unique_id') AS customer_unique_id,
       max(as_text) FILTER (column_name = 'customer_zip_code_prefix') AS customer_zip_code_prefix,
       max(as_text) FILTER (column_name = 'customer_city') AS customer_city,
       max(as_text) FILTER (column_name = 'customer_state') AS customer_state
FROM upload_values
WHERE table_name = 'customers'
GROUP BY ALL
