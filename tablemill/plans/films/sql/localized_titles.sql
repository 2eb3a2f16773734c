-- Each title's name in each region.
-- uses: akas_clean, typed_titles
SELECT title_id, region, title AS local_title, language,
    count(*) OVER (PARTITION BY title_id, region) AS candidates,
    title <> primary_title AS is_renamed
FROM akas_clean
LEFT JOIN typed_titles USING (title_id)
WHERE is_original_title = 0 AND region IS NOT NULL AND title IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY title_id, region ORDER BY if('display' IN (type_1, type_2), 0, 1), akas_id
)
