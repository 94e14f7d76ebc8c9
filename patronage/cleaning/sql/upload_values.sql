-- Every field of the good records of loaded uploads, read as each type that it fits.
SELECT upload_id, table_name, record_number, column_name,
       CASE WHEN field NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN field END AS as_text,
       try_cast(regexp_extract(field, '^-?\d+$') AS BIGINT) AS as_integer,
       try_cast(regexp_extract(field, '^-?\d+(\.\d+)?$') AS DOUBLE) AS as_number,
       CASE WHEN field >= '0001' THEN try_cast(regexp_extract(
           field, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') AS TIMESTAMP)
       END AS as_time
FROM upload_fields
JOIN upload_records USING (upload_id, record_number)
JOIN standardize_columns USING (upload_id, field_number)
JOIN load_tables USING (upload_id)
WHERE status = 'loaded' AND surplus = 0
