-- Every cell with its value under either number type, and whether it fits that type.
-- uses: classified_cells
WITH valued AS (
    SELECT *, if(cell_type = 'TEXT', NULL, number) AS as_real,
        if(cell_type = 'TEXT', NULL, TRY_CAST(cell AS DECIMAL(38, 18))) AS exact,
        if(exact % 1 = 0, TRY_CAST(exact AS BIGINT), NULL) AS as_integer,
        lower(trim(cell, ' ')) = 'null' AS says_null
    FROM classified_cells
)
SELECT *, says_null OR as_real IS NOT NULL AS fits_real,
    says_null OR as_integer IS NOT NULL AS fits_integer
FROM valued
