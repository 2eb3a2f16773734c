-- The episode table.
-- uses: sifted_episodes
SELECT id AS title_episode_id,
    TRY_CAST(regexp_extract(parent_title_id, '(?s)^.. *([+-]?[0-9]+) *$', 1) AS BIGINT) AS title_id,
    TRY_CAST(regexp_extract(season_number, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS season_number,
    TRY_CAST(regexp_extract(episode_number, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS episode_number
FROM sifted_episodes
WHERE outcome = 'staged'
