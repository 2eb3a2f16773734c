-- Every unfit cell, and what becomes of it when commas are repaired and columns widened.
-- uses: csv_inferred_types, valued_cells
WITH repaired AS (
    SELECT file_id, source_row_id, column_no, cell, column_type AS voted_type,
        CASE
            WHEN regexp_full_match(cell, ' *[+-]?[1-9][0-9]{0,2}(,[0-9]{3})+ *')
                THEN replace(cell, ',', '')
            WHEN regexp_full_match(cell, ' *[+-]?[0-9]+,[0-9]+ *') THEN replace(cell, ',', '.')
        END AS mended,
        coalesce(mended::DOUBLE, as_real) AS value,
        TRY_CAST(mended AS DECIMAL(38, 18)) % 1 = 0 AND TRY_CAST(mended AS BIGINT) IS NOT NULL
            AS is_whole
    FROM valued_cells
    JOIN csv_inferred_types USING (file_id, column_no)
    WHERE column_type = 'REAL' AND NOT fits_real OR column_type = 'INTEGER' AND NOT fits_integer
)
SELECT file_id, source_row_id, column_no, cell AS bad_value,
    if(bool_or(value IS NOT NULL AND is_whole IS NOT TRUE) OVER (PARTITION BY file_id, column_no),
        'REAL', voted_type) AS column_type,
    bool_and(value IS NOT NULL) OVER (PARTITION BY file_id, source_row_id) AS recovered,
    if(recovered, value, NULL) AS stored_value
FROM repaired
