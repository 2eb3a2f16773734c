-- The lines that are not staged, beside the line that won their key.
-- uses: sifted_lines
SELECT line.dump_name, line.line_no, line.outcome AS reason, line.fields[1] AS first_field,
    kept.line_no AS kept_line_no,
    if(kept.line_no IS NULL, NULL, line.fields IS NOT DISTINCT FROM kept.fields) AS same_values
FROM sifted_lines AS line
LEFT JOIN sifted_lines AS kept ON kept.dump_name = line.dump_name
    AND kept.line_no = if(line.outcome = 'repeated_key', line.winner, NULL)
WHERE line.outcome <> 'staged'
