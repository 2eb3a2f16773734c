-- The known-for titles in which neither the credits nor the crew lists name the person.
-- uses: crew_places, model_person_title_known_for, typed_credits, typed_titles
SELECT person_id, title_id, title_id IN (SELECT title_id FROM typed_titles) AS is_known_title
FROM model_person_title_known_for
ANTI JOIN typed_credits USING (person_id, title_id)
ANTI JOIN crew_places USING (person_id, title_id)
