-- Each season of each series.
-- uses: model_title_episode, model_title_rating, typed_titles
SELECT e.title_id AS series_id, season_number, series.primary_title AS series_title,
    count(*) AS episodes, avg(own.run_time_minutes) AS mean_minutes,
    count(average_rating) AS rated_episodes, avg(average_rating) AS mean_rating,
    first(title_episode_id
        ORDER BY average_rating DESC, number_of_votes DESC NULLS LAST, title_episode_id
    ) FILTER (average_rating IS NOT NULL) AS best_episode_id
FROM model_title_episode AS e
LEFT JOIN typed_titles AS series ON series.title_id = e.title_id
LEFT JOIN typed_titles AS own ON own.title_id = title_episode_id
LEFT JOIN model_title_rating AS r ON r.title_id = title_episode_id
WHERE e.title_id IS NOT NULL
GROUP BY ALL
