-- Every field of every upload, without its quoting. Record 0 is the header.
WITH files AS (
    SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '("[^"]*"|[^"\n])*\n') AS lines
    FROM csv_uploads
), kept AS (
    SELECT *, [regexp_replace(line, '\r?\n$', '') FOR line IN lines IF NOT regexp_full_match(line, '\r?\n')] AS texts
    FROM files
), records AS (
    SELECT upload_id, target_table, generate_subscripts(texts, 1) - 1 AS record_number,
           regexp_extract_all(unnest(texts) || ',', '((?:"[^"]*"|[^",])*),', 1) AS fields
    FROM kept
), cells AS (
    SELECT upload_id, target_table, record_number, len(fields) AS width,
           generate_subscripts(fields, 1) AS field_number, unnest(fields) AS field
    FROM records
)
SELECT * REPLACE (CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS field)
FROM cells
