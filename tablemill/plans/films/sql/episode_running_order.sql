-- All episodes in running order.
-- uses: model_title_episode
SELECT title_episode_id, title_id AS series_id, season_number, episode_number,
    row_number() OVER (
        ORDER BY title_id NULLS FIRST, season_number NULLS FIRST, episode_number NULLS FIRST,
            title_episode_id
    ) AS overall_position,
    if(title_id IS NULL, NULL, row_number() OVER series) AS series_position,
    if(title_id IS NULL, NULL, lag(title_episode_id) OVER series) AS previous_episode_id
FROM model_title_episode
WINDOW series AS (
    PARTITION BY title_id
    ORDER BY season_number NULLS FIRST, episode_number NULLS FIRST, title_episode_id
)
