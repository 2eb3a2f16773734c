-- Who played which character in which title.
-- uses: typed_credits
WITH parsed AS (
    SELECT *, if(json_valid(characters), characters, 'null')::JSON AS document,
        json_type(document) = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(document, '$[*]')) AS is_list
    FROM typed_credits
    WHERE person_id IS NOT NULL AND characters NOT IN ('', '\N')
)
SELECT DISTINCT title_id, person_id,
    unnest(if(is_list, json_extract_string(document, '$[*]'), [characters])) AS character_name
FROM parsed
