-- Titles, running time and weighted rating by genre and decade, with subtotals.
-- uses: model_title_rating, typed_titles
WITH dated AS (
    SELECT *, start_year - (start_year % 10 + 10) % 10 AS decade,
        if(average_rating IS NOT NULL AND number_of_votes > 0, number_of_votes, NULL) AS weight
    FROM typed_titles
    LEFT JOIN model_title_rating USING (title_id)
    WHERE start_year IS NOT NULL AND len(genre_list) > 0
)
SELECT genre, decade, count(*) AS titles, avg(run_time_minutes) AS mean_minutes,
    sum(average_rating * weight) / sum(weight) AS weighted_rating
FROM (SELECT *, unnest(genre_list) AS genre FROM dated)
GROUP BY genre, ROLLUP (decade)
UNION ALL
SELECT NULL, decade, count(*), avg(run_time_minutes), sum(average_rating * weight) / sum(weight)
FROM dated
GROUP BY ROLLUP (decade)
HAVING count(*) > 0
