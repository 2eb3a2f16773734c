-- Repeated and skipped episode numbers.
-- uses: model_title_episode
WITH used AS (
    SELECT title_id AS series_id, season_number, episode_number AS n, count(*) AS episodes,
        lead(episode_number) OVER (PARTITION BY title_id, season_number ORDER BY episode_number)
            AS next_n
    FROM model_title_episode
    WHERE title_id IS NOT NULL AND season_number IS NOT NULL AND episode_number IS NOT NULL
    GROUP BY title_id, season_number, episode_number
)
SELECT series_id, season_number, n AS from_number, n AS to_number, 'repeat' AS fault, episodes
FROM used WHERE episodes > 1
UNION ALL
SELECT series_id, season_number, n + 1, next_n - 1, 'gap', 0 FROM used WHERE next_n - 1 > n
