-- Missing values, distinct values, skew and range of every raw column.
WITH frequencies AS (
    SELECT table_name, column_name, words, amount, count(*) AS occurrences,
           coalesce(words NOT IN ('', 'NA', 'N/A', 'null', 'NaN'), NOT isnan(amount), false) AS present
    FROM raw_cells
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(occurrences), 0)::BIGINT AS row_count,
       coalesce(sum(occurrences) FILTER (NOT present), 0)::BIGINT AS missing_count,
       count(*) FILTER (present) AS distinct_count,
       coalesce(max(occurrences) FILTER (present), 0) AS top_count,
       min(amount) FILTER (present) AS min_number,
       max(amount) FILTER (present) AS max_number,
       max(length(words)) FILTER (present) AS max_length
FROM known_columns LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY ALL
