-- Each credited person's career.
-- uses: model_person, model_title_rating, typed_credits, typed_titles
WITH careers AS (
    SELECT person_id, person_name, count(*) AS titles, min(start_year) AS first_year,
        max(start_year) AS last_year, avg(average_rating) AS mean_rating
    FROM (SELECT DISTINCT person_id, title_id FROM typed_credits WHERE person_id IS NOT NULL)
    LEFT JOIN model_person USING (person_id)
    LEFT JOIN typed_titles USING (title_id)
    LEFT JOIN model_title_rating USING (title_id)
    GROUP BY person_id, person_name
)
SELECT *, (
    SELECT category FROM typed_credits AS c
    WHERE c.person_id = careers.person_id AND category IS NOT NULL
    GROUP BY category ORDER BY count(DISTINCT title_id) DESC, category LIMIT 1
) AS main_category
FROM careers
