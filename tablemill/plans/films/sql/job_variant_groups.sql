-- Jobs grouped by their set of words.
-- uses: typed_credits
WITH jobs AS (
    SELECT job AS job_name, count(*) AS credits,
        coalesce(array_to_string(list_sort(list_distinct([
            word FOR word IN regexp_extract_all(lower(job), '[\p{L}\p{Nd}]+')
            IF word NOT IN ('the', 'by')
        ])), ' '), '') AS group_key
    FROM typed_credits
    WHERE job IS NOT NULL
    GROUP BY job
)
SELECT *,
    first(job_name) OVER (PARTITION BY group_key ORDER BY credits DESC, job_name) AS preferred_name,
    (sum(credits) OVER (PARTITION BY group_key))::BIGINT AS group_credits
FROM jobs
