-- The records and cells of files whose quote marks are all in place.
-- uses: csv_dialects
WITH marked AS (
    SELECT *, row_number() OVER file_order AS place,
        coalesce(sum(len(string_split(line_text, quote_mark)) - 1) OVER (
            file_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) % 2 = 0 AS starts_record
    FROM csv_lines
    JOIN csv_dialects USING (file_id)
    WINDOW file_order AS (PARTITION BY file_id ORDER BY line_no)
), numbered AS (
    SELECT *, count(*) FILTER (starts_record) OVER (PARTITION BY file_id ORDER BY line_no)
        AS record_no
    FROM marked
    WHERE line_text <> '' OR NOT starts_record
), joined AS (
    SELECT file_id, field_delimiter AS d, quote_mark AS q, record_no, min(line_no) AS first_line_no,
        min(place) <= 10 AS is_early,
        string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
    FROM numbered
    GROUP BY ALL
)
SELECT *, [
    if(starts_with(cell, q), replace(cell[2:-2], q || q, q), cell)
    FOR cell IN regexp_extract_all(
        record_text || d, replace(replace('((?:Q[^Q]*Q)+|[^D]*)[D]', 'Q', q), 'D', d), 1
    )
] AS cells
FROM joined
