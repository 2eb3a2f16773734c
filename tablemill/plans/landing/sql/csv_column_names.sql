-- A table-ready name for each column.
-- uses: csv_header_detection, file_records
WITH raw AS (
    SELECT file_id, column_no, if(has_header, cell, NULL) AS raw_name,
        replace(raw_name, q, '') AS bare
    FROM (
        SELECT file_id, q, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
        FROM file_records
        WHERE record_no = 1
    )
    JOIN csv_header_detection USING (file_id)
), named AS (
    SELECT *, array_to_string([
        if(regexp_matches(run, '\pL'), upper(run[1]) || lower(run[2:]), run)
        FOR run IN regexp_extract_all(bare, '\pL+|\PL+')
    ], '') AS cased,
        if(cased <> '', regexp_replace(translate(cased, '.-', '__'), ' +', '_', 'g'),
            'Column_' || column_no) AS name
    FROM raw
)
SELECT file_id, column_no, raw_name,
    concat(name, '_' || nullif(row_number() OVER same_name, 1)) AS column_name
FROM named
WINDOW same_name AS (PARTITION BY file_id, name ORDER BY column_no)
