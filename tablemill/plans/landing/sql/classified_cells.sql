-- Every cell with its value as a number, its type, and whether it votes.
-- uses: csv_records
SELECT *,
    TRY_CAST(regexp_extract(
        trim(cell, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
    ) AS DOUBLE) AS number,
    CASE
        WHEN TRY_CAST(regexp_extract(cell, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) IS NOT NULL
            THEN 'INTEGER'
        WHEN isfinite(number) THEN 'REAL'
        ELSE 'TEXT'
    END AS cell_type,
    source_row_id % 10 = 1 AND source_row_id < 1000 AS is_sampled
FROM csv_records
