-- Monthly bars of each series.
-- uses: price_upsert
SELECT table_name, date_trunc('month', price_date)::DATE AS month_start, count(*) AS day_count,
    any_value(open_price ORDER BY price_date) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    any_value(close_price ORDER BY price_date DESC) AS close_price,
    any_value(adj_close ORDER BY price_date DESC) AS adj_close,
    TRY_CAST(sum(volume) AS BIGINT) AS volume
FROM price_upsert
GROUP BY table_name, month_start
