-- The staged credits, typed.
-- uses: sifted_principals
SELECT id AS title_id, place AS ordering,
    TRY_CAST(regexp_extract(person_id, '(?s)^.. *([+-]?[0-9]+) *$', 1) AS BIGINT) AS person_id,
    category, nullif(job, '\N') AS job, characters
FROM sifted_principals
WHERE outcome = 'staged'
