-- The professions in each person's first three places.
-- uses: sifted_names
SELECT id AS person_id, profession_rank,
    string_split(primary_profession, ',')[profession_rank] AS profession_name
FROM sifted_names, range(1, 4) AS ranks(profession_rank)
WHERE outcome = 'staged' AND profession_name NOT IN ('', '\N')
