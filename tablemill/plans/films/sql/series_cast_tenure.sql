-- Each series' cast, from the credits of its episodes.
-- uses: episode_running_order, model_principal_character, typed_credits
WITH appearances AS (
    SELECT DISTINCT series_id, person_id, title_id, season_number, series_position
    FROM typed_credits
    JOIN episode_running_order ON title_episode_id = title_id
    WHERE category IN ('actor', 'actress', 'self') AND person_id IS NOT NULL
        AND series_id IS NOT NULL
), runs AS (
    SELECT series_id, person_id, count(*) AS length
    FROM (
        SELECT *, series_position
            - row_number() OVER (PARTITION BY series_id, person_id ORDER BY series_position) AS run
        FROM appearances
    )
    GROUP BY series_id, person_id, run
), parts AS (
    SELECT series_id, person_id, character_name
    FROM appearances
    JOIN model_principal_character USING (title_id, person_id)
    GROUP BY series_id, person_id, character_name
    QUALIFY row_number() OVER (
        PARTITION BY series_id, person_id ORDER BY count(*) DESC, character_name
    ) = 1
)
SELECT series_id, person_id, count(*) AS episodes, count(*) / max(size) AS episode_share,
    min(season_number) AS first_season, max(season_number) AS last_season,
    max(longest) AS longest_run, max(character_name) AS main_character
FROM appearances
JOIN (SELECT series_id, count(*) AS size FROM episode_running_order GROUP BY ALL) USING (series_id)
JOIN (SELECT series_id, person_id, max(length) AS longest FROM runs GROUP BY ALL)
    USING (series_id, person_id)
LEFT JOIN parts USING (series_id, person_id)
GROUP BY series_id, person_id
