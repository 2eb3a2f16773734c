-- The alternative titles with their keys; only those flagged 0 have a region.
-- uses: akas_clean, model_akas_dimensions
SELECT akas_id, title_id, title AS akas_title, if(is_original_title = 0, r.id, NULL) AS region_id,
    l.id AS language_id, a.id AS attribute_id, is_original_title
FROM akas_clean
LEFT JOIN model_akas_dimensions AS r ON r.dimension = 'akas_region' AND r.name = region
LEFT JOIN model_akas_dimensions AS l ON l.dimension = 'akas_language' AND l.name = language
LEFT JOIN model_akas_dimensions AS a ON a.dimension = 'akas_attribute' AND a.name = attribute
