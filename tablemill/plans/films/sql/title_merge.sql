-- The title table after the next dump is merged in.
-- uses: typed_next_titles, typed_titles
WITH earlier AS (
    SELECT * EXCLUDE (genre_list) FROM typed_titles
), later AS (
    SELECT * EXCLUDE (genre_list) FROM typed_next_titles
), altered AS (
    SELECT title_id FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
)
SELECT *, if(title_id IN (FROM altered), 2, 1)::BIGINT AS revision, false AS is_deleted FROM later
UNION ALL
SELECT *, 2, true FROM earlier ANTI JOIN later USING (title_id)
