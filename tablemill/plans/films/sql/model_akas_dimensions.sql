-- Regions, languages and types numbered by name, and attributes from the commonest.
-- uses: akas_clean
SELECT dimension, row_number() OVER (
    PARTITION BY dimension ORDER BY if(dimension = 'akas_attribute', count(*), 0) DESC, name
) AS id, name
FROM (
    SELECT unnest(['akas_region', 'akas_language', 'akas_type', 'akas_type', 'akas_attribute'])
        AS dimension,
        unnest([region, language, type_1, type_2, nullif(attribute, '\N')]) AS name
    FROM akas_clean
)
WHERE name IS NOT NULL
GROUP BY dimension, name
