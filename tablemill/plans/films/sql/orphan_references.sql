-- The title and person ids that the model uses but lacks. Lookup ids cannot dangle.
-- uses: model_akas_title, model_person, model_person_profession, model_person_title_known_for
-- uses: model_principal_character, model_title, model_title_crew, model_title_episode
-- uses: model_title_genre, model_title_principals, model_title_rating
WITH used(table_name, column_name, missing_id) AS (
    SELECT 'title_genre', 'title_id', title_id FROM model_title_genre
    UNION ALL
    SELECT 'person_title_known_for', 'title_id', title_id FROM model_person_title_known_for
    UNION ALL
    SELECT 'principal_character', 'title_id', title_id FROM model_principal_character
    UNION ALL
    SELECT 'title_principals', 'title_id', title_id FROM model_title_principals
    UNION ALL
    SELECT 'title_episode', 'title_id', title_id FROM model_title_episode
    UNION ALL
    SELECT 'title_rating', 'title_id', title_id FROM model_title_rating
    UNION ALL
    SELECT 'title_crew', 'title_id', title_id FROM model_title_crew
    UNION ALL
    SELECT 'akas_title', 'title_id', title_id FROM model_akas_title
    UNION ALL
    SELECT 'person_profession', 'person_id', person_id FROM model_person_profession
    UNION ALL
    SELECT 'person_title_known_for', 'person_id', person_id FROM model_person_title_known_for
    UNION ALL
    SELECT 'principal_character', 'person_id', person_id FROM model_principal_character
    UNION ALL
    SELECT 'title_principals', 'person_id', person_id FROM model_title_principals
    UNION ALL
    SELECT 'title_crew', 'person_id', person_id FROM model_title_crew
), known(column_name, missing_id) AS (
    SELECT 'title_id', title_id FROM model_title
    UNION ALL
    SELECT 'person_id', person_id FROM model_person
)
SELECT *, count(*) AS row_count
FROM used
ANTI JOIN known USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
