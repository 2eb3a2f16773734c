-- Every document with the benchmark items that it holds, by joining all their shingles.
WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS id, text FROM (SELECT DISTINCT * FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0
), shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id, unnest([
        array_to_string(words[start:start + width - 1], ' ')
        FOR start IN range(1, greatest(len(words) - width + 2, 2))
    ]) AS shingle
    FROM split, widths
    WHERE len(words) > 0 AND (NOT is_item OR width = least(len(words), 5))
), leaks AS (
    SELECT d.id AS doc_id, count(*) / size AS containment
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item) AS i
    JOIN shingles AS d ON d.shingle = i.shingle AND NOT d.is_item
    GROUP BY d.id, i.id, size
    HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS leaked_items,
    coalesce(max(containment), 0) AS containment
FROM documents
LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
