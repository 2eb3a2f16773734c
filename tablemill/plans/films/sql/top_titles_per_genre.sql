-- The ten best-rated titles of each genre and type.
-- uses: model_title_rating, typed_titles
SELECT genre, title_type, row_number() OVER (
    PARTITION BY genre, title_type ORDER BY average_rating DESC, number_of_votes DESC, title_id
) AS place, title_id, primary_title, average_rating, number_of_votes
FROM (SELECT *, unnest(genre_list) AS genre FROM typed_titles)
JOIN model_title_rating USING (title_id)
WHERE title_type IS NOT NULL AND average_rating IS NOT NULL AND number_of_votes >= 100
QUALIFY place <= 10
