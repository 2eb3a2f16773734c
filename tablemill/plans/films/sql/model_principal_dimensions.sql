-- Credit categories and jobs, numbered from the commonest.
-- uses: typed_credits
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, name) AS id,
    name
FROM (
    SELECT 'principal_category' AS dimension, category AS name FROM typed_credits
    UNION ALL
    SELECT 'principal_job', job FROM typed_credits
)
WHERE name IS NOT NULL
GROUP BY dimension, name
