-- Every data record, with how many fields it has beyond those of its header.
SELECT r.upload_id, r.target_table AS table_name, r.record_number, r.width - h.width AS surplus
FROM upload_fields r
JOIN upload_fields h ON h.upload_id = r.upload_id AND h.record_number = 0 AND h.field_number = 1
WHERE r.record_number > 0 AND r.field_number = 1
