-- The number of rows with an identical twin in each raw table.
SELECT table_name, count(*) AS row_count
FROM (SELECT table_name, list((words, amount) ORDER BY column_name) AS content
      FROM validated_cells
      GROUP BY table_name, row_id
      QUALIFY count(*) OVER (PARTITION BY table_name, content) > 1)
GROUP BY ALL
