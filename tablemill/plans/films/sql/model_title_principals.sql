-- The distinct credits, keyed by category and job.
-- uses: model_principal_dimensions, typed_credits
SELECT DISTINCT title_id, person_id, c.id AS category_id, j.id AS job_id
FROM typed_credits
LEFT JOIN model_principal_dimensions AS c
    ON c.dimension = 'principal_category' AND c.name = category
LEFT JOIN model_principal_dimensions AS j ON j.dimension = 'principal_job' AND j.name = job
