-- The distinct, cleaned alternative titles, numbered in one order.
-- uses: sifted_akas
WITH tidied AS (
    SELECT *, replace(trim(types, ' '), chr(2), ' ') AS tidy_types, strpos(tidy_types, ' ') AS gap
    FROM sifted_akas
    WHERE outcome = 'staged'
), cleaned AS (
    SELECT DISTINCT id AS title_id, title,
        nullif(region, '\N') AS region,
        nullif(language, '\N') AS language,
        if(gap > 0, left(tidy_types, gap - 1), nullif(types, '\N')) AS type_1,
        if(gap > 0, substr(tidy_types, gap + 1), NULL) AS type_2,
        replace(trim(attributes, ' '), chr(2), ' ') AS attribute,
        is_original_title::BIGINT AS is_original_title
    FROM tidied
)
SELECT row_number() OVER (
    ORDER BY title_id, is_original_title DESC NULLS LAST, title NULLS FIRST, region NULLS FIRST,
        language NULLS FIRST, type_1 NULLS FIRST, type_2 NULLS FIRST, attribute NULLS FIRST
) AS akas_id, *
FROM cleaned
