-- People who share half of their titles or more, by brute force.
-- uses: typed_credits
WITH active AS (
    SELECT *, count(*) OVER (PARTITION BY person_id) AS titles
    FROM (SELECT DISTINCT title_id, person_id FROM typed_credits WHERE person_id IS NOT NULL)
    QUALIFY titles >= 5
)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_titles,
    count(*) / (a.titles + b.titles - count(*)) AS similarity
FROM active AS a
JOIN active AS b ON a.title_id = b.title_id AND a.person_id < b.person_id
GROUP BY a.person_id, b.person_id, a.titles, b.titles
HAVING similarity >= 0.5
