-- Professions, numbered from the commonest.
-- uses: ranked_professions
SELECT row_number() OVER (ORDER BY count(*) DESC, profession_name) AS profession_id, profession_name
FROM ranked_professions
GROUP BY profession_name
