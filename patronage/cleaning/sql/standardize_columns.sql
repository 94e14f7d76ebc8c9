-- The header names of every upload, standardized, with collisions and strangers flagged.
SELECT upload_id, field_number, field AS raw_name, replace(lower(field), ' ', '_') AS column_name,
       count(*) OVER (PARTITION BY upload_id, replace(lower(field), ' ', '_')) > 1 AS collides,
       k.column_name IS NOT NULL AS known
FROM upload_fields
LEFT JOIN known_columns k ON k.table_name = target_table AND k.column_name = replace(lower(field), ' ', '_')
WHERE record_number = 0
