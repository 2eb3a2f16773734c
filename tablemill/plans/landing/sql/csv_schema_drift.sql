-- The columns that differ between a table's successive files.
-- uses: csv_inferred_types, data_records, routed_files
WITH steps AS (
    SELECT table_name, file_id,
        lag(file_id) OVER (PARTITION BY table_name ORDER BY landed_at, file_id) AS previous_file_id
    FROM routed_files
    SEMI JOIN data_records USING (file_id)
    QUALIFY previous_file_id IS NOT NULL
), types AS (
    SELECT file_id AS owner, column_name, arg_min(column_type, column_no) AS type
    FROM csv_inferred_types
    GROUP BY ALL
)
SELECT table_name, file_id, previous_file_id, column_name,
    CASE WHEN a.type IS NULL THEN 'added' WHEN b.type IS NULL THEN 'dropped' ELSE 'retyped' END
        AS drift,
    a.type AS old_type, b.type AS new_type
FROM (SELECT * FROM steps JOIN types ON owner = previous_file_id) AS a
FULL JOIN (SELECT * FROM steps JOIN types ON owner = file_id) AS b
    USING (table_name, file_id, previous_file_id, column_name)
WHERE a.type IS DISTINCT FROM b.type
