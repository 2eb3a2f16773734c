-- Directors and writers from both dumps.
-- uses: crew_places, typed_credits
SELECT title_id, person_id, crew_role, c.title_id IS NOT NULL AS in_crew,
    p.title_id IS NOT NULL AS in_principals
FROM (SELECT DISTINCT title_id, person_id, crew_role FROM crew_places) AS c
FULL JOIN (
    SELECT DISTINCT title_id, person_id, category AS crew_role
    FROM typed_credits
    WHERE person_id IS NOT NULL AND category IN ('director', 'writer')
) AS p USING (title_id, person_id, crew_role)
