-- The records that break their file's inferred types.
-- uses: csv_inferred_types, valued_cells
SELECT file_id, source_row_id, count(*) AS bad_cells, min(column_no) AS column_no,
    arg_min(cell, column_no) AS bad_value, arg_min(column_type, column_no) AS expected_type,
    string_agg(column_name || ': ''' || cell || ''' is not ' || column_type, '; '
        ORDER BY column_no) AS error_message
FROM valued_cells
JOIN csv_inferred_types USING (file_id, column_no)
WHERE column_type = 'REAL' AND NOT fits_real OR column_type = 'INTEGER' AND NOT fits_integer
GROUP BY file_id, source_row_id
