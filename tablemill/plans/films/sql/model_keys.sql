-- One row per row of the model: its table, its primary key, and any rule that the row breaks.
-- uses: model_akas_title, model_akas_title_type, model_lookups, model_person
-- uses: model_person_profession, model_person_title_known_for, model_principal_character
-- uses: model_title, model_title_crew, model_title_episode, model_title_genre
-- uses: model_title_principals, model_title_rating
SELECT dimension AS table_name, [id]::VARCHAR[] AS key,
    if(name IS NULL, 'null_name', NULL) AS broken
FROM model_lookups
UNION ALL
SELECT 'title', [title_id]::VARCHAR[],
    if(is_adult NOT IN (0, 1), 'bad_flag', NULL)
FROM model_title
UNION ALL
SELECT 'title_genre', [title_id, genre_id]::VARCHAR[], NULL
FROM model_title_genre
UNION ALL
SELECT 'person', [person_id]::VARCHAR[],
    if(person_name IS NULL, 'null_name', NULL)
FROM model_person
UNION ALL
SELECT 'person_profession', [person_id, profession_id, profession_rank]::VARCHAR[], NULL
FROM model_person_profession
UNION ALL
SELECT 'person_title_known_for', [person_id, title_id]::VARCHAR[], NULL
FROM model_person_title_known_for
UNION ALL
SELECT 'principal_character', [title_id::VARCHAR, person_id::VARCHAR, character_name]::VARCHAR[],
    NULL
FROM model_principal_character
UNION ALL
SELECT 'title_principals', [title_id, person_id, category_id]::VARCHAR[], NULL
FROM model_title_principals
UNION ALL
SELECT 'title_episode', [title_episode_id]::VARCHAR[], NULL
FROM model_title_episode
UNION ALL
SELECT 'title_rating', [title_id]::VARCHAR[], NULL
FROM model_title_rating
UNION ALL
SELECT 'title_crew', [title_id, person_id, profession_id]::VARCHAR[], NULL
FROM model_title_crew
UNION ALL
SELECT 'akas_title', [akas_id]::VARCHAR[],
    if(is_original_title NOT IN (0, 1), 'bad_flag', NULL)
FROM model_akas_title
UNION ALL
SELECT 'akas_title_type', [akas_id, type_id]::VARCHAR[], NULL
FROM model_akas_title_type
