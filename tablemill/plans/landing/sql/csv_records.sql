-- Every cell of every data record.
-- uses: data_records
SELECT file_id, source_row_id, column_no, coalesce(cells[column_no], '') AS cell
FROM (SELECT *, unnest(range(1, column_count + 1)) AS column_no FROM data_records)
