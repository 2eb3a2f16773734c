-- Directors and performers with three or more titles in common, by brute force.
-- uses: crew_places, model_title_rating, typed_credits
SELECT d.person_id AS director_id, p.person_id AS performer_id, count(*) AS shared_titles,
    avg(average_rating) AS mean_rating
FROM (SELECT DISTINCT title_id, person_id FROM crew_places WHERE crew_role = 'director') AS d
JOIN (
    SELECT DISTINCT title_id, person_id FROM typed_credits WHERE category IN ('actor', 'actress')
) AS p USING (title_id)
LEFT JOIN model_title_rating USING (title_id)
WHERE d.person_id <> p.person_id
GROUP BY ALL
HAVING count(*) >= 3
