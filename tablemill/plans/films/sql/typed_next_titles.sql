-- The next dump's staged titles, typed.
-- uses: sifted_next_basics
SELECT id AS title_id, title_type, primary_title, original_title, is_adult::BIGINT AS is_adult,
    TRY_CAST(regexp_extract(start_year, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS start_year,
    TRY_CAST(regexp_extract(end_year, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS end_year,
    TRY_CAST(regexp_extract(run_time_minutes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
        AS run_time_minutes,
    genres,
    list_distinct([g FOR g IN string_split(genres, ',') IF g NOT IN ('', '\N')]) AS genre_list
FROM sifted_next_basics
WHERE outcome = 'staged'
