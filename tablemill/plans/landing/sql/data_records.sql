-- The records below any header, numbered from 1.
-- uses: csv_header_detection, file_records
SELECT *, record_no - has_header::INTEGER AS source_row_id
FROM file_records
JOIN csv_header_detection USING (file_id)
WHERE source_row_id > 0
