-- Each person's ranked professions, keyed.
-- uses: model_profession, ranked_professions
SELECT person_id, profession_id, profession_rank
FROM ranked_professions
JOIN model_profession USING (profession_name)
