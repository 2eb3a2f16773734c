-- The landed files with their table and load date.
SELECT *,
    if(target_name <> '', upper(regexp_replace(target_name, '[- ]', '_', 'g')), 'MY_DATA')
        AS table_name,
    make_timestamp(epoch_us(landed_at))::DATE AS date_loaded
FROM csv_files
