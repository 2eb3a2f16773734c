-- One period for each run of equal ratings.
-- uses: feed_readings
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY dumped_at)
        - row_number() OVER (PARTITION BY title_id, rating ORDER BY dumped_at) AS run
    FROM feed_readings
)
SELECT title_id, min(dumped_at) AS valid_from,
    lead(min(dumped_at)) OVER (PARTITION BY title_id ORDER BY min(dumped_at)) AS valid_to,
    rating AS average_rating, count(*) AS readings, arg_max(votes, dumped_at) AS last_votes
FROM runs
GROUP BY title_id, rating, run
