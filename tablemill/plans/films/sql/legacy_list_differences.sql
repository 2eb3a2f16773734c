-- The list elements that only the old loader's splitting, or only the model's, finds.
-- uses: sifted_basics, sifted_names, sifted_principals
WITH characters AS (
    SELECT line_no, characters,
        replace(replace(replace(characters, '","', '|'), '["', ''), '"]', '') AS piped,
        if(json_valid(characters), characters, 'null')::JSON AS document,
        json_type(document) = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(document, '$[*]')) AS is_list
    FROM sifted_principals
    WHERE outcome = 'staged' AND characters NOT IN ('', '\N')
), lists(field, line_no, legacy, model) AS (
    SELECT 'genres', line_no,
        [
            g FOR g IN [regexp_extract(genres, '(?s)^[^,]*,[^,]*,(.*)', 1)]
                || string_split(genres, ',')[1:2]
            IF g NOT IN ('', '\N')
        ],
        [g FOR g IN string_split(genres, ',') IF g NOT IN ('', '\N')]
    FROM sifted_basics
    WHERE outcome = 'staged'
    UNION ALL
    SELECT 'primary_profession', line_no, ['\N'], []
    FROM sifted_names
    WHERE outcome = 'staged' AND list_contains(string_split(primary_profession, ',')[1:3], '\N')
    UNION ALL
    SELECT 'characters', line_no,
        if(piped = '', [], string_split(regexp_replace(piped, '\|$', ''), '|')),
        if(is_list, json_extract_string(document, '$[*]'), [characters])
    FROM characters
), elements AS (
    SELECT field, line_no, 'legacy' AS reader, unnest(legacy) AS element FROM lists
    UNION
    SELECT field, line_no, 'model', unnest(model) FROM lists
)
SELECT field, line_no, min(reader) AS found_by, element
FROM elements
GROUP BY field, line_no, element
HAVING count(*) = 1
