-- Directors and writers, keyed by profession.
-- uses: crew_places, model_profession
SELECT DISTINCT title_id, person_id, profession_id
FROM crew_places
JOIN model_profession ON profession_name = crew_role
