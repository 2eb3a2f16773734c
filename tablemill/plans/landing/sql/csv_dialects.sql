-- Each file's delimiter and quote mark.
WITH sampled AS (
    SELECT * FROM csv_lines QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) <= 10
), quotes AS (
    SELECT file_id, if(
        count(*) FILTER ('''' IN (left(line_text, 1), right(line_text, 1)))
            > count(*) FILTER ('"' IN (left(line_text, 1), right(line_text, 1))),
        '''', '"'
    ) AS quote_mark
    FROM csv_files
    LEFT JOIN sampled USING (file_id)
    GROUP BY file_id
), unquoted AS (
    SELECT file_id, quote_mark, unnest([',', chr(9), ';', '|']) AS candidate,
        unnest([1, 2, 3, 4]) AS preference,
        regexp_replace(line_text, replace('Q[^Q]*(Q|$)', 'Q', quote_mark), '', 'g') AS text
    FROM quotes
    LEFT JOIN sampled USING (file_id)
), tallies AS (
    SELECT file_id, quote_mark, candidate, preference, count(*) AS lines,
        coalesce(len(string_split(text, candidate)) - 1, 0) AS occurrences
    FROM unquoted
    GROUP BY ALL
)
SELECT file_id, first(candidate ORDER BY occurrences * lines DESC, preference) AS field_delimiter,
    quote_mark
FROM tallies
GROUP BY file_id, quote_mark
