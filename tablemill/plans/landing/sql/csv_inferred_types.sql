-- Each column's type by plurality vote.
-- uses: classified_cells, csv_column_names
WITH winners AS (
    SELECT file_id, column_no, cell_type, count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY file_id, column_no) AS sample_size
    FROM classified_cells
    WHERE is_sampled
    GROUP BY file_id, column_no, cell_type
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_id, column_no ORDER BY count(*) DESC, min(source_row_id)
    )
)
SELECT file_id, column_no, column_name, coalesce(cell_type, 'TEXT') AS column_type,
    coalesce(votes, 0) AS votes, coalesce(sample_size, 0)::BIGINT AS sample_size
FROM csv_column_names
LEFT JOIN winners USING (file_id, column_no)
