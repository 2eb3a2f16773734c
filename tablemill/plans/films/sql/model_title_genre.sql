-- The bridge between titles and genres.
-- uses: model_title_dimensions, typed_titles
SELECT title_id, id AS genre_id
FROM (SELECT title_id, unnest(genre_list) AS genre FROM typed_titles)
JOIN model_title_dimensions ON dimension = 'genre' AND name = genre
