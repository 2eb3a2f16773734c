-- The data records with another number of cells than their file has columns.
-- uses: data_records
SELECT file_id, source_row_id, first_line_no, len(cells) AS cell_count, column_count,
    coalesce(list_reduce(
        nullif(cells[column_count + 1:], []), lambda text, cell: text || d || cell
    ), '') AS dropped_text
FROM data_records
WHERE len(cells) <> column_count
