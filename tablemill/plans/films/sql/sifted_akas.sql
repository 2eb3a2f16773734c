-- The lines of title_akas, each with its key as numbers and its outcome in staging.
WITH keyed AS (
    SELECT *,
        TRY_CAST(regexp_extract(title_id, '(?s)^.. *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id,
        TRY_CAST(regexp_extract(ordering, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS place
    FROM title_akas
), checked AS (
    SELECT *, CASE
        WHEN id IS NULL OR place IS NULL THEN 'bad_key'
        WHEN is_original_title NOT IN ('0', '1') THEN 'bad_flag'
    END AS fault
    FROM keyed
)
SELECT *,
    min(line_no) OVER (PARTITION BY fault, id, place) AS winner,
    coalesce(fault, if(line_no = winner, 'staged', 'repeated_key')) AS outcome
FROM checked
