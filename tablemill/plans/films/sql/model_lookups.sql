-- The rows of all nine lookup tables.
-- uses: model_akas_dimensions, model_principal_dimensions, model_profession
-- uses: model_title_dimensions
SELECT * FROM model_title_dimensions
UNION ALL SELECT * FROM model_principal_dimensions
UNION ALL SELECT * FROM model_akas_dimensions
UNION ALL SELECT 'profession', * FROM model_profession
