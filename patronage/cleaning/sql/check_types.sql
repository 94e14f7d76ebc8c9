-- The columns of each upload whose inferred type differs from the declared one.
SELECT upload_id, table_name, column_name,
       CASE count(*) WHEN count(as_integer) THEN 'bigint'
                     WHEN count(as_number) THEN 'double'
                     WHEN count(as_time) THEN 'timestamp_ntz'
                     ELSE 'string'
       END AS actual_data_type,
       data_type AS expected_data_type
FROM upload_values
JOIN known_columns USING (table_name, column_name)
WHERE as_text IS NOT NULL AND column_name <> 'order_approved_at'
GROUP BY upload_id, table_name, column_name, data_type
HAVING actual_data_type <> data_type
