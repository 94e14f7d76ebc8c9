-- The number of negative prices and freight charges.
SELECT table_name, column_name, count(*) AS row_count
FROM validated_cells
WHERE column_name IN ('price', 'freight_value') AND amount < 0
GROUP BY ALL
