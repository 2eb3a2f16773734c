-- The distinct titles in each person's first four places.
-- uses: sifted_names
SELECT DISTINCT id AS person_id,
    TRY_CAST(regexp_extract(element, '(?s)^.. *([+-]?[0-9]+) *$', 1) AS BIGINT) AS title_id
FROM sifted_names, unnest(string_split(known_for_titles, ',')[1:4]) AS known(element)
WHERE outcome = 'staged' AND title_id IS NOT NULL
