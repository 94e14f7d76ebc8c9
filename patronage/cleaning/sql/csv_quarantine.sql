-- The records and values that a lenient load would lose.
SELECT upload_id, table_name, record_number, column_name,
       if(data_type = 'timestamp_ntz', 'bad_time', 'bad_number') AS reason, as_text AS raw_value
FROM upload_values
JOIN known_columns USING (table_name, column_name)
WHERE as_text IS NOT NULL
  AND CASE data_type WHEN 'bigint' THEN as_integer IS NULL
                     WHEN 'double' THEN as_number IS NULL
                     WHEN 'timestamp_ntz' THEN as_time IS NULL
      END
UNION ALL
SELECT upload_id, table_name, record_number, NULL, if(surplus < 0, 'too_few_fields', 'too_many_fields'), NULL
FROM upload_records
JOIN load_tables USING (upload_id)
WHERE status = 'loaded' AND surplus <> 0
