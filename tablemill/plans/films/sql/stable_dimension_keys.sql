-- Genres and title types after the next dump's are added.
-- uses: model_title_dimensions, typed_next_titles
WITH in_use AS (
    SELECT 'genre' AS dimension, unnest(genre_list) AS name FROM typed_next_titles
    UNION
    SELECT 'title_type', title_type FROM typed_next_titles WHERE title_type IS NOT NULL
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY d.id NULLS LAST, name) AS id,
    name,
    CASE WHEN d.id IS NULL THEN 'new' WHEN in_use.name IS NULL THEN 'retired' ELSE 'kept' END
        AS presence
FROM model_title_dimensions AS d
FULL JOIN in_use USING (dimension, name)
