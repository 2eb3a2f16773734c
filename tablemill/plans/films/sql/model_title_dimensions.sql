-- Genres and title types, numbered by name.
-- uses: typed_titles
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY name) AS id, name
FROM (
    SELECT 'genre' AS dimension, unnest(genre_list) AS name FROM typed_titles
    UNION
    SELECT 'title_type', title_type FROM typed_titles WHERE title_type IS NOT NULL
)
