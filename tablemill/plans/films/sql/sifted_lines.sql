-- The lines of all seven dumps with their outcomes.
-- uses: sifted_akas, sifted_basics, sifted_crew, sifted_episodes, sifted_names, sifted_principals
-- uses: sifted_ratings
SELECT 'title_basics' AS dump_name, line_no, outcome, winner,
    [title_id, title_type, primary_title, original_title, is_adult, start_year, end_year,
        run_time_minutes, genres] AS fields
FROM sifted_basics
UNION ALL
SELECT 'name_basics' AS dump_name, line_no, outcome, winner,
    [person_id, primary_name, birth_year, death_year, primary_profession, known_for_titles] AS
        fields
FROM sifted_names
UNION ALL
SELECT 'title_principals' AS dump_name, line_no, outcome, winner,
    [title_id, ordering, person_id, category, job, characters] AS fields
FROM sifted_principals
UNION ALL
SELECT 'title_crew' AS dump_name, line_no, outcome, winner,
    [title_id, directors, writers] AS fields
FROM sifted_crew
UNION ALL
SELECT 'title_episode' AS dump_name, line_no, outcome, winner,
    [episode_id, parent_title_id, season_number, episode_number] AS fields
FROM sifted_episodes
UNION ALL
SELECT 'title_ratings' AS dump_name, line_no, outcome, winner,
    [title_id, average_rating, number_of_votes] AS fields
FROM sifted_ratings
UNION ALL
SELECT 'title_akas' AS dump_name, line_no, outcome, winner,
    [title_id, ordering, title, region, language, types, attributes, is_original_title] AS
        fields
FROM sifted_akas
