-- The columns of the tables that remain when the files are loaded in the order of their ids.
-- uses: csv_inferred_types, csv_load, csv_typed_rows
WITH remaining AS (
    SELECT * FROM csv_load QUALIFY file_id = max(file_id) OVER (PARTITION BY table_name)
), columns(file_id, column_no, column_name, data_type, null_count, distinct_count) AS (
    SELECT file_id, 1, 'Source_Row_ID', 'bigint', 0, loaded_rows FROM remaining
    UNION ALL
    SELECT file_id, 2, 'Date_Loaded', 'date', 0, least(loaded_rows, 1) FROM remaining
    UNION ALL
    SELECT file_id, column_no + 2, column_name,
        CASE column_type WHEN 'INTEGER' THEN 'bigint' WHEN 'REAL' THEN 'double' ELSE 'string' END,
        count(source_row_id) - count(integer_value) - count(real_value) - count(text_value),
        count(DISTINCT integer_value) + count(DISTINCT real_value) + count(DISTINCT text_value)
    FROM csv_inferred_types
    LEFT JOIN csv_typed_rows USING (file_id, column_no, column_name, column_type)
    GROUP BY ALL
)
SELECT table_name, column_no, column_name, data_type, file_id, loaded_rows AS row_count,
    rejected_rows AS error_rows, null_count, distinct_count,
    if(loaded_rows > 0, DATE '2025-03-01', NULL) AS date_loaded
FROM remaining
JOIN columns USING (file_id)
