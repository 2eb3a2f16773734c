-- The last delivered row for each series and day.
-- uses: price_table_load, routed_files
SELECT table_name, TRY_CAST(date_text AS DATE) AS price_date, open_price, high_price, low_price,
    close_price, adj_close, volume, file_id, source_row_id,
    count(*) OVER (PARTITION BY table_name, date_text) AS versions
FROM price_table_load
JOIN routed_files USING (file_id)
WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND year(price_date) >= 1600
QUALIFY 1 = row_number() OVER (
    PARTITION BY table_name, date_text ORDER BY landed_at DESC, file_id DESC, source_row_id DESC
)
