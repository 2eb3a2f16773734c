-- Each distinct credit at its earliest place.
-- uses: typed_credits
SELECT title_id, min(ordering) AS ordering, person_id, category, job, count(*) AS copies
FROM typed_credits
GROUP BY title_id, person_id, category, job
