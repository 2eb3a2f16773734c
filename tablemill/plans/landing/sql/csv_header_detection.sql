-- Whether each file has a header.
-- uses: file_records
WITH early_cells AS (
    SELECT *, regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(cell AS DOUBLE)) IS TRUE AS is_number
    FROM (
        SELECT file_id, record_no, len(cells) AS width, generate_subscripts(cells, 1) AS column_no,
            unnest(cells) AS cell
        FROM file_records
        WHERE is_early OR record_no = 1
    )
), votes AS (
    SELECT file_id, CASE
        WHEN count(w.cell) = 0 THEN 1
        WHEN bool_and(w.is_number) THEN if(h.is_number, -1, 1)
        WHEN NOT bool_or(w.is_number) AND min(length(w.cell)) = max(length(w.cell))
            THEN if(length(h.cell) = min(length(w.cell)), -1, 1)
        ELSE 0
    END AS vote
    FROM (SELECT * FROM early_cells WHERE record_no = 1) AS h
    LEFT JOIN (SELECT * FROM early_cells WHERE record_no > 1) AS w USING (file_id, width, column_no)
    GROUP BY file_id, column_no, h.cell, h.is_number
)
SELECT file_id, coalesce(sum(vote), 0) > 0 AS has_header, count(vote) AS column_count
FROM csv_files
LEFT JOIN votes USING (file_id)
GROUP BY file_id
