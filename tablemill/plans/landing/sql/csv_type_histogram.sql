-- The types of all cells per column.
-- uses: classified_cells
SELECT file_id, column_no, cell_type, count(*) AS cells,
    count(*) FILTER (is_sampled) AS sampled_cells, min(source_row_id) AS first_row
FROM classified_cells
GROUP BY ALL
