-- Where lenient casts and cut crew lists give other values than the model.
-- uses: crew_places, sifted_basics, sifted_ratings
WITH texts AS (
    SELECT id, 'start_year' AS field, start_year AS text FROM sifted_basics WHERE outcome = 'staged'
    UNION ALL
    SELECT id, 'number_of_votes', number_of_votes FROM sifted_ratings WHERE outcome = 'staged'
), compared AS (
    SELECT id AS title_id, field,
        greatest(-9223372036854775808, least(9223372036854775807,
            coalesce(TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]+)', 1) AS HUGEINT), 0)
        ))::BIGINT AS legacy_value,
        TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS model_value
    FROM texts
    WHERE text IS NOT NULL
    UNION ALL
    SELECT title_id, crew_role || 's', count(DISTINCT person_id) FILTER (place <= shorter),
        count(DISTINCT person_id)
    FROM crew_places
    GROUP BY title_id, crew_role
)
SELECT * FROM compared WHERE legacy_value IS DISTINCT FROM model_value
