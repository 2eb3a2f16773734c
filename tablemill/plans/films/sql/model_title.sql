-- The title table.
-- uses: model_title_dimensions, typed_titles
SELECT title_id, id AS type_id, primary_title, original_title, is_adult, start_year, end_year,
    run_time_minutes
FROM typed_titles
LEFT JOIN model_title_dimensions ON dimension = 'title_type' AND name = title_type
