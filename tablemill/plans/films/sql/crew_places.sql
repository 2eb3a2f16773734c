-- Each readable id in the crew lists, with its place and the length of the shorter list.
-- uses: sifted_crew
WITH lists AS (
    SELECT id AS title_id, unnest(['director', 'writer']) AS crew_role,
        string_split(unnest([directors, writers]), ',') AS elements,
        least(
            if(directors <> '', len(string_split(directors, ',')), 0),
            if(writers <> '', len(string_split(writers, ',')), 0)
        ) AS shorter
    FROM sifted_crew
    WHERE outcome = 'staged'
), places AS (
    SELECT title_id, crew_role, shorter, generate_subscripts(elements, 1) AS place,
        TRY_CAST(regexp_extract(unnest(elements), '(?s)^.. *([+-]?[0-9]+) *$', 1) AS BIGINT)
            AS person_id
    FROM lists
)
SELECT * FROM places WHERE person_id IS NOT NULL
