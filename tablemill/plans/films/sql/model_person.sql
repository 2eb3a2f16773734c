-- The person table.
-- uses: sifted_names
SELECT id AS person_id, primary_name AS person_name,
    TRY_CAST(regexp_extract(birth_year, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS birth_year,
    TRY_CAST(regexp_extract(death_year, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS death_year
FROM sifted_names
WHERE outcome = 'staged'
