-- The typed cells of the fitting records.
-- uses: csv_inferred_types, csv_quarantine, valued_cells
SELECT file_id, source_row_id, column_no, column_name, column_type,
    if(column_type = 'INTEGER', as_integer, NULL) AS integer_value,
    if(column_type = 'REAL', as_real, NULL) AS real_value,
    if(column_type = 'TEXT', cell, NULL) AS text_value
FROM valued_cells
JOIN csv_inferred_types USING (file_id, column_no)
ANTI JOIN csv_quarantine USING (file_id, source_row_id)
