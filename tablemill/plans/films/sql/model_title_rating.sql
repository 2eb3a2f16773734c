-- The rating table, with ratings to one decimal.
-- uses: sifted_ratings
SELECT id AS title_id,
    TRY_CAST(regexp_extract(
        trim(average_rating, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
    ) AS DECIMAL(38, 1))::DOUBLE AS average_rating,
    TRY_CAST(regexp_extract(number_of_votes, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS number_of_votes
FROM sifted_ratings
WHERE outcome = 'staged'
