-- What happened to each upload.
WITH headers AS (
    SELECT upload_id, bool_or(collides) AS collides FROM standardize_columns GROUP BY ALL
), checked AS (
    SELECT upload_id, file_name, target_table, received_at,
           CASE WHEN target_table NOT IN ('customers', 'orders', 'order_items', 'products') THEN 'unknown_table'
                WHEN content IS NULL THEN 'missing'
                WHEN coalesce(collides, true) THEN 'unreadable'
           END AS fault
    FROM csv_uploads LEFT JOIN headers USING (upload_id)
), judged AS (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY file_name, fault ORDER BY received_at, upload_id) = 1, 'loaded', 'repeat'
    )) AS status
    FROM checked
)
SELECT j.upload_id, file_name, target_table, status,
       count(*) FILTER (surplus = 0) AS good_records, count(*) FILTER (surplus <> 0) AS bad_records
FROM judged j
LEFT JOIN upload_records r ON r.upload_id = j.upload_id AND status = 'loaded'
GROUP BY ALL
