-- The distinct feed lines with readable id, rating and votes.
WITH typed AS (
    SELECT DISTINCT feed_id, dumped_at, landed_at,
        TRY_CAST(regexp_extract(title_id, '(?s)^.. *([+-]?[0-9]+) *$', 1) AS BIGINT) AS title_id,
        regexp_extract(
            trim(average_rating, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        ) AS rating_text,
        TRY_CAST(regexp_extract(number_of_votes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS votes
    FROM rating_feed
)
SELECT *, TRY_CAST(rating_text AS DOUBLE) AS rating
FROM typed
WHERE title_id IS NOT NULL AND isfinite(rating) AND votes IS NOT NULL
