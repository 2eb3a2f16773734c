-- The fitting records of the price files, typed.
-- uses: csv_column_names, routed_files, valued_cells
WITH price_files AS (
    SELECT file_id FROM csv_column_names GROUP BY file_id
    HAVING list(column_name ORDER BY column_no)
        = ['Date', 'Open', 'High', 'Low', 'Close', 'Adj_Close', 'Volume']
)
SELECT file_id, source_row_id, date_loaded,
    max(cell) FILTER (column_no = 1) AS date_text,
    max(as_real) FILTER (column_no = 2) AS open_price,
    max(as_real) FILTER (column_no = 3) AS high_price,
    max(as_real) FILTER (column_no = 4) AS low_price,
    max(as_real) FILTER (column_no = 5) AS close_price,
    max(as_real) FILTER (column_no = 6) AS adj_close,
    max(as_integer) FILTER (column_no = 7) AS volume
FROM valued_cells
JOIN price_files USING (file_id)
JOIN routed_files USING (file_id)
GROUP BY file_id, source_row_id, date_loaded
HAVING bool_and(CASE column_no WHEN 1 THEN true WHEN 7 THEN fits_integer ELSE fits_real END)
