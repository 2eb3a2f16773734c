-- The model's rows whose values cannot be true.
-- uses: model_person, model_title_episode, model_title_rating, typed_titles
WITH checked(table_name, id, rules) AS (
    SELECT 'title', title_id, [
        if(end_year < start_year, 'ends_before_start', NULL),
        if(start_year < 1870, 'starts_before_film', NULL),
        if(run_time_minutes < 1, 'no_running_time', NULL),
        if(run_time_minutes > 2880, 'runs_for_days', NULL)
    ]
    FROM typed_titles
    UNION ALL
    SELECT 'person', person_id, [
        if(death_year < birth_year, 'dies_before_birth', NULL),
        if(death_year::HUGEINT - birth_year > 125, 'lives_too_long', NULL)
    ]
    FROM model_person
    UNION ALL
    SELECT 'title_rating', title_id, [
        if(average_rating < 1 OR average_rating > 10, 'rating_off_scale', NULL),
        if(average_rating IS NOT NULL AND number_of_votes < 1, 'rated_without_votes', NULL)
    ]
    FROM model_title_rating
    UNION ALL
    SELECT 'title_episode', title_episode_id, [
        if(own.start_year < series.start_year, 'starts_before_series', NULL),
        if(title_episode_id = e.title_id, 'is_own_series', NULL)
    ]
    FROM model_title_episode AS e
    JOIN typed_titles AS own ON own.title_id = title_episode_id
    LEFT JOIN typed_titles AS series ON series.title_id = e.title_id
)
SELECT table_name, id, unnest([rule FOR rule IN rules IF rule IS NOT NULL]) AS rule FROM checked
