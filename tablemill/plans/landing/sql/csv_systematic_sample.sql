-- Every tenth data record among the first thousand.
-- uses: data_records
SELECT file_id, source_row_id, first_line_no, record_text
FROM data_records
WHERE source_row_id % 10 = 1 AND source_row_id < 1000
