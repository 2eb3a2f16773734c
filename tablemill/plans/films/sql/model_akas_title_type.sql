-- The bridge between alternative titles and their types.
-- uses: akas_clean, model_akas_dimensions
SELECT DISTINCT akas_id, id AS type_id
FROM (SELECT akas_id, unnest([type_1, type_2]) AS type FROM akas_clean)
JOIN model_akas_dimensions ON dimension = 'akas_type' AND name = type
