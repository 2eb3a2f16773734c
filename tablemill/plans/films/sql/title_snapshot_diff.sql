-- The titles that differ between two dumps.
-- uses: sifted_basics, sifted_next_basics
SELECT id AS title_id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        if(a.title_type IS DISTINCT FROM b.title_type, 'title_type', NULL),
        if(a.primary_title IS DISTINCT FROM b.primary_title, 'primary_title', NULL),
        if(a.original_title IS DISTINCT FROM b.original_title, 'original_title', NULL),
        if(a.is_adult IS DISTINCT FROM b.is_adult, 'is_adult', NULL),
        if(a.start_year IS DISTINCT FROM b.start_year, 'start_year', NULL),
        if(a.end_year IS DISTINCT FROM b.end_year, 'end_year', NULL),
        if(a.run_time_minutes IS DISTINCT FROM b.run_time_minutes, 'run_time_minutes', NULL),
        if(a.genres IS DISTINCT FROM b.genres, 'genres', NULL)
    ) END AS changed_columns
FROM (SELECT * FROM sifted_basics WHERE outcome = 'staged') AS a
FULL JOIN (SELECT * FROM sifted_next_basics WHERE outcome = 'staged') AS b USING (id)
WHERE changed_columns IS DISTINCT FROM ''
