-- Fitting and rejected records per file, and whether it is the last for its table.
-- uses: csv_quarantine, data_records, routed_files
SELECT file_id, table_name, table_name || '_ERROR' AS error_table,
    count(source_row_id) - count(bad_cells) AS loaded_rows, count(bad_cells) AS rejected_rows,
    row_number() OVER (PARTITION BY table_name ORDER BY landed_at DESC, file_id DESC) = 1
        AS is_current
FROM routed_files
LEFT JOIN data_records USING (file_id)
LEFT JOIN csv_quarantine USING (file_id, source_row_id)
GROUP BY file_id, table_name, landed_at
