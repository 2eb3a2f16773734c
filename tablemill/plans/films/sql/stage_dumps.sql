-- How many lines of each dump have each outcome.
-- uses: sifted_lines
SELECT dump_name, count(*) AS line_count,
    count(*) FILTER (outcome = 'staged') AS staged,
    count(*) FILTER (outcome = 'bad_key') AS bad_key,
    count(*) FILTER (outcome = 'bad_flag') AS bad_flag,
    count(*) FILTER (outcome = 'repeated_key') AS repeated_key
FROM sifted_lines
GROUP BY dump_name
