-- The number of missing values in each raw column.
SELECT table_name, column_name, count(*) AS row_count
FROM validated_cells
WHERE words IS NULL AND amount IS NULL
GROUP BY ALL
