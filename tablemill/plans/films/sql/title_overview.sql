-- One wide row per title.
-- uses: akas_clean, crew_places, model_person, model_title_episode, model_title_rating
-- uses: typed_credits, typed_titles
SELECT t.title_id, primary_title, title_type,
    coalesce(array_to_string(list_sort(genre_list), ','), '') AS genres,
    average_rating, number_of_votes,
    (SELECT e.title_id FROM model_title_episode AS e WHERE title_episode_id = t.title_id)
        AS series_id,
    (SELECT count(DISTINCT person_id) FROM crew_places AS c
        WHERE c.title_id = t.title_id AND crew_role = 'director') AS directors,
    (SELECT count(DISTINCT person_id) FROM typed_credits AS c WHERE c.title_id = t.title_id)
        AS people,
    (SELECT count(DISTINCT region) FROM akas_clean AS a WHERE a.title_id = t.title_id) AS regions,
    (SELECT person_name FROM typed_credits AS c LEFT JOIN model_person USING (person_id)
        WHERE c.title_id = t.title_id AND category IN ('actor', 'actress')
        ORDER BY ordering LIMIT 1) AS lead_name
FROM typed_titles AS t
LEFT JOIN model_title_rating USING (title_id)
